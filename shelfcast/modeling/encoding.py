"""Categorical feature encoding. Label matching is case- and whitespace-sensitive."""

from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs, quoted
from shelfcast.operators.running_totals import add_running_totals
from shelfcast.schemas import LABEL_COLUMNS

Vocabulary = Mapping[str, Sequence[str]]

SPLIT_COUNT_EXPRS = {
    "train_rows": "count_if(side = 'train')",
    "test_rows": "count_if(side = 'test')",
}


class Indicator(NamedTuple):
    """A one-hot column ``name`` that is true where the ``source`` column equals ``label``."""

    name: str
    source: str
    label: str

    def column(self) -> Column:
        """Return the indicator as a boolean column, false where the source is null."""
        return F.equal_null(quoted(self.source), F.lit(self.label)).alias(self.name)


def count_labels(
    rows: DataFrame, columns: Sequence[str], **count_exprs: str
) -> DataFrame:
    """Aggregate additive ``count_exprs`` per ``column_name`` and ``label`` in a single scan.

    Null labels are included. Pre-aggregating by label combination keeps the unpivot small.
    """
    return (
        rows.groupBy(*columns)
        .agg(*aliased_exprs(**count_exprs))
        .unpivot(list(count_exprs), list(columns), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(*aliased_exprs(**{name: f"sum({name})" for name in count_exprs}))
    )


def build_label_vocabulary(
    rows: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> Vocabulary:
    """Collect each column's distinct non-null labels, one per indicator, in code point order."""
    counts = count_labels(rows, columns, uses="count(*)").dropna().collect()
    return {
        name: sorted(row.label for row in counts if row.column_name == name)
        for name in columns
    }


def build_indicators(
    vocabulary: Vocabulary, reserved_names: Sequence[str] = ()
) -> list[Indicator]:
    """Build one indicator per label, named ``<column>_<label>``.

    Spark column names are case-insensitive, so a name that collides with an earlier one or with
    ``reserved_names`` gets a numeric suffix: ``demand_trend_Stable``, ``demand_trend_stable_2``.
    """
    used_names = {name.upper().casefold() for name in reserved_names}
    indicators = []
    for source, labels in vocabulary.items():
        for label in labels:
            candidates = (
                f"{source}_{label}" + (f"_{n}" if n > 1 else "") for n in count(1)
            )
            name = next(
                name for name in candidates if name.upper().casefold() not in used_names
            )
            used_names.add(name.upper().casefold())
            indicators.append(Indicator(name, source, label))
    return indicators


def one_hot_encode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the vocabulary's columns with boolean indicators, appended after the other columns.

    Reusing a vocabulary gives new data the same schema. Unseen labels encode as all false.
    """
    passthrough_cols = [name for name in rows.columns if name not in vocabulary]
    # Look up each label's index once, so the indicators compare integers instead of strings.
    label_indices = {
        source: F.coalesce(
            F.array_position(F.lit(list(labels)), F.col(quoted(source))), F.lit(0)
        )
        for source, labels in vocabulary.items()
        if labels
    }
    indicator_cols = [
        (F.col(quoted(source)) == vocabulary[source].index(label) + 1).alias(name)
        for name, source, label in build_indicators(vocabulary, passthrough_cols)
    ]
    return rows.withColumns(label_indices).select(
        *map(quoted, passthrough_cols), *indicator_cols
    )


def align_categories(
    split_df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return each label with its code in the training vocabulary and its row count per ``side``.

    Codes are zero-based, in code point order. Null and test-only labels get a null code.
    """
    counts_df = derive(
        count_labels(split_df, columns, **SPLIT_COUNT_EXPRS),
        coded="if(label IS NOT NULL AND train_rows > 0, 1, 0)",
    )
    return add_running_totals(
        counts_df, ["label"], ["coded"], groups=["column_name"]
    ).select(
        "column_name",
        "label",
        *aliased_exprs(label_code="if(coded = 1, int(running_coded) - 1, NULL)"),
        *SPLIT_COUNT_EXPRS,
    )
