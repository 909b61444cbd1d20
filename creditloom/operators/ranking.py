"""Flag the top-scoring rows of a DataFrame without a global sort."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from creditloom.functions.sql import holds, literal, quote, with_columns
from creditloom.operators.cumulative import number_rows
from creditloom.operators.quantiles import order_statistics


def flag_top_fraction(
    df: DataFrame,
    score_column: str,
    share: float,
    tiebreakers: Sequence[str],
    flag_column: str,
) -> DataFrame:
    """Add ``flag_column``, true for exactly the top ``share`` of scored rows, with the row count rounded down.

    The cutoff is the highest unflagged score, computed as an exact order statistic. Only rows tied at the cutoff
    are ranked, by ascending ``tiebreakers``. ``df`` is scanned several times, so materialize it first if it is
    expensive to compute.
    """
    if not 0 < share < 1:
        raise ValueError(f"the share must lie between 0 and 1, not {share}")
    stats = order_statistics(df, [score_column], [float(1 - Fraction(str(share)))]).get(
        score_column
    )
    if stats is None:
        return with_columns(df, **{flag_column: "false"})
    n_top = math.floor(stats.count * Fraction(str(share)))
    cutoff = literal(stats.at[stats.count - n_top - 1])
    is_above = holds(f"{quote(score_column)} > {cutoff}")
    is_tied = holds(f"{quote(score_column)} = {cutoff}")
    n_remaining = n_top - df.filter(is_above).count()
    tied_df = with_columns(
        number_rows(df.filter(is_tied), [], tiebreakers, flag_column),
        **{flag_column: f"{quote(flag_column)} <= {n_remaining}"},
    )
    return with_columns(
        df.filter(f"NOT {is_tied}"), **{flag_column: is_above}
    ).unionByName(tied_df)
