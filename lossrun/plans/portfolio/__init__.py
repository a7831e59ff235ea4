"""Jobs that analyse claim cost and claim handling across the portfolio."""
