"""Tests for which columns are scanned when computing exact quantiles."""

from creditloom.operators import quantiles
from creditloom.operators.reshape import melt


def test_only_columns_with_unresolved_ranks_are_rescanned(spark, monkeypatch):
    scanned_columns = []

    def melt_spy(df, columns):
        scanned_columns.append(list(columns))
        return melt(df, columns)

    monkeypatch.setattr(quantiles, "melt", melt_spy)
    input_df = spark.range(101).selectExpr(
        "id % 3 AS few", "1e9 + id AS dense", "7 AS same", "-1e9 - id AS negative"
    )
    medians = quantiles.exact_quantiles(input_df, input_df.columns, [0.5])
    assert medians == {
        "few": [1],
        "dense": [1e9 + 50],
        "same": [7],
        "negative": [-1e9 - 50],
    }
    assert scanned_columns == [input_df.columns, ["dense", "negative"]]
