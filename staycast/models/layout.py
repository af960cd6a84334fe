"""Layout of a stay's features in the model input array.

Each numeric feature has its own entry. The one-hot indicators of a categorical column are mutually exclusive, so they
share one entry holding the 1-based index of the active indicator, or 0 if none is set. This keeps the array short
regardless of cardinality.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from staycast.functions.sql import map_lookup, quoted
from staycast.operators.encoding import Indicator, OneHotEncoding


@dataclass(frozen=True)
class Layout:
    """Ordered feature ``names`` and the number of ``indicators`` in each array entry (0 for a numeric feature)."""

    names: tuple[str, ...]
    indicators: tuple[int, ...]

    @classmethod
    def of(cls, names: Sequence[str], encoding: OneHotEncoding) -> "Layout":
        """Return the layout of the array produced by ``build_feature_array_sql(names, encoding)``."""
        return cls(
            tuple(names),
            tuple(len(indicators) for _, indicators in _entries(names, encoding)),
        )

    @classmethod
    def of_numbers(cls, names: Sequence[str]) -> "Layout":
        return cls(tuple(names), (0,) * len(names))

    @classmethod
    def from_dict(cls, data: dict) -> "Layout":
        return cls(tuple(data["names"]), tuple(data["indicators"]))

    def __add__(self, other: "Layout") -> "Layout":
        return Layout(self.names + other.names, self.indicators + other.indicators)


def build_feature_array_sql(names: Sequence[str], encoding: OneHotEncoding) -> str:
    """Return SQL that assembles the named numeric columns and indicators of a recoded row into a feature array."""
    values = []
    for column, indicators in _entries(names, encoding):
        category_indices = {
            indicator.category: index for index, indicator in enumerate(indicators, 1)
        }
        index_sql = f"coalesce({map_lookup(f'string({quoted(column)})', category_indices, 'int')}, 0)"
        values.append(f"float({index_sql if indicators else quoted(column)})")
    return f"cast(array({', '.join(values)}) AS array<float>)"


def _entries(
    names: Sequence[str], encoding: OneHotEncoding
) -> Iterator[tuple[str, list[Indicator]]]:
    """Yield the source column and indicators for each array entry."""
    by_name = {indicator.name: indicator for indicator in encoding.indicators}
    for column, group in groupby(
        names, lambda name: by_name[name].column if name in by_name else name
    ):
        yield column, [by_name[name] for name in group if name in by_name]
