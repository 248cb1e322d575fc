"""Copies of a table in which one feature at a time is permuted across all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, first, lit, struct, xxhash64

from staycast.functions.fragments import typed_array, quoted, text_literal
from staycast.operators.ordering import with_rank
from staycast.schemas import LABEL

UNSHUFFLED = ""


def build_permuted_copies(
    df: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Return an unmodified copy of the rows plus one copy per feature with that feature permuted.

    The ``shuffled`` column holds the permuted feature's name, or ``UNSHUFFLED``. Rows are ranked in two independent
    random orders by hashing ``row_pos``, and each row takes the value from its donor, the row with the same rank in
    the other order. This gives a uniform, deterministic permutation of the whole table.
    """
    row_struct = struct(*map(quoted, [LABEL, *features])).alias("row")
    exploded_df = df.select(
        "row_pos", row_struct, explode(lit(["own", "donor"])).alias("role")
    )
    ranked_df = with_rank(
        exploded_df,
        "place",
        ["role"],
        [xxhash64(lit(seed), "role", "row_pos"), "row_pos"],
    )
    pairs_df = (
        ranked_df.groupBy("place").pivot("role", ["own", "donor"]).agg(first("row"))
    )
    copy_names_sql = typed_array(map(text_literal, [UNSHUFFLED, *features]), "string")
    indexed_features = enumerate(map(quoted, features), start=1)
    feature_exprs = [
        f"IF(copy_no = {copy_no}, donor.{name}, own.{name}) AS {name}"
        for copy_no, name in indexed_features
    ]
    copies_df = pairs_df.selectExpr(
        "own", "donor", f"posexplode({copy_names_sql}) AS (copy_no, shuffled)"
    )
    return copies_df.selectExpr("shuffled", f"own.{LABEL}", *feature_exprs)
