"""The members of a governed dimension as constants, for rules that look at one row at a time."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from lossrun.functions import ColumnOrName, column
from lossrun.functions.logic import hashed_map_lookup
from lossrun.functions.text import fold, normalized_spellings
from lossrun.operators.frames import union_all
from lossrun.schemas import Dimension


def _is_in_labels(text: Column, labels: Iterable[str]) -> Column:
    return hashed_map_lookup(text, dict.fromkeys(labels, True), "boolean").isNotNull()


@dataclass(frozen=True)
class Vocabulary:
    """A dimension's labels by key."""

    dimension: Dimension
    members: Mapping[int, str]

    def has_label(self, text: ColumnOrName) -> Column:
        """True if ``text`` is exactly a label; never null."""
        return _is_in_labels(column(text), self.members.values())

    def has_label_in_any_case(self, text: ColumnOrName) -> Column:
        """True if ``text`` is a label but for its case; never null."""
        return _is_in_labels(lower(text), map(str.lower, self.members.values()))

    def label_of_key(self, key: ColumnOrName) -> Column:
        """The label of the member with this key, or null."""
        return hashed_map_lookup(column(key), self.members, "string")

    def key_of_text(self, text: ColumnOrName) -> Column:
        """The key of the member that ``text`` means, whatever its case, padding or alias."""
        return hashed_map_lookup(fold(text), self._keys_by_spelling(), "bigint")

    def label_of_text(self, text: ColumnOrName) -> Column:
        """The governed spelling of ``text``, or null if it means no member."""
        labels = {
            spelling: self.members[key]
            for spelling, key in self._keys_by_spelling().items()
        }
        return hashed_map_lookup(fold(text), labels, "string")

    def _keys_by_spelling(self) -> dict[str, int]:
        """Where members share a spelling, the lowest key is entered last and wins."""
        return {
            spelling: key
            for key, label in sorted(self.members.items(), reverse=True)
            for spelling in normalized_spellings(label)
        }


# Vocabularies by the name of their label column, such as "region".
Vocabularies = Mapping[str, Vocabulary]


def load_vocabularies(
    tables: Mapping[str, DataFrame], dimensions: Iterable[Dimension]
) -> Vocabularies:
    """Read all members of these dimensions, whose spellings stewards govern, in one job."""
    by_label = {dimension.label: dimension for dimension in dimensions}
    listed = union_all(
        tables[dimension.table].select(
            lit(name).alias("name"),
            col(dimension.key).alias("key"),
            col(dimension.label).alias("label"),
        )
        for name, dimension in by_label.items()
    )
    members = sorted(listed.collect())
    return {
        name: Vocabulary(
            dimension, {row.key: row.label for row in members if row.name == name}
        )
        for name, dimension in by_label.items()
    }
