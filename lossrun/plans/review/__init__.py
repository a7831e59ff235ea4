"""Jobs that prioritize claims for manual review and monitor the underlying risk score."""
