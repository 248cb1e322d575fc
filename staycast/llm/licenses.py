"""Detect license notices in a corpus with MinHash LSH, using only built-in Spark functions.

Documents are split into sliding windows of shingles with 50% overlap. Templates are indexed as pieces short enough to
fit entirely inside one window at any offset, which gives a lower bound on the Jaccard similarity of piece and window.
The number of LSH bands is derived from that bound and the target collision probability.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
)

from staycast.llm.license_notices import notice_rows
from staycast.llm.tables import (
    with_join_hint,
    materialize,
    stored_result,
    select_document_texts,
)
from staycast.llm.words import casefolded_words, index_range, hash_shingles
from staycast.sources.tables import create_small_df


@dataclass(frozen=True)
class LicenseScanConfig:
    """Match threshold, shingling parameters and target LSH collision probability for a license scan."""

    containment: float = 0.8
    shingle_words: int = 3
    step: int = 4
    collision_probability: float = 0.999

    def __post_init__(self):
        if not (
            0 < self.containment <= 1
            and 0 < self.collision_probability < 1 <= min(self.shingle_words, self.step)
        ):
            raise ValueError(f"Unusable settings: {self}")

    @property
    def window_shingles(self) -> int:
        return 2 * self.step

    @property
    def piece_shingles(self) -> int:
        return self.step + 1

    @property
    def bands(self) -> int:
        """Number of two-row LSH bands. Templates shorter than one piece use each row as a separate band."""
        single_row_bands = max(
            self._bands_needed(size, rows=1) for size in range(1, self.piece_shingles)
        )
        return max(
            self._bands_needed(self.piece_shingles, rows=2),
            math.ceil(single_row_bands / 2),
        )

    def least_similarity(self, piece_shingles: int) -> float:
        """Return the Jaccard similarity of a window and a piece that just meets the containment threshold."""
        overlap = math.ceil(round(self.containment * piece_shingles, 9))
        return overlap / (self.window_shingles + piece_shingles - overlap)

    def _bands_needed(self, piece_shingles: int, rows: int) -> int:
        miss_probability = 1 - self.least_similarity(piece_shingles) ** rows
        return math.ceil(math.log(1 - self.collision_probability, miss_probability))


def load_standard_templates(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, notice_rows(), "license string, text string")


@stored_result
def find_licenses(
    docs: DataFrame, templates: DataFrame, scan: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with the highest ``containment``.

    ``templates`` has one row per notice variant, with ``license`` and ``text`` columns. Containment is the exact
    fraction of a template's distinct shingles found in the document, ignoring case and punctuation. A partial match is
    dropped if a higher-scoring match covers all its shingles, which distinguishes versions of a license; ties are all
    returned. Texts that are null or have no words never match, and templates with a null license are ignored. Texts
    are not truncated, null and duplicate ids are handled by ``deduplicate_by_id``, and empty input returns no rows.
    """
    texts = select_document_texts(docs)
    template_shingles = _with_shingles(
        templates.filter("license IS NOT NULL").select("license", "text"), scan
    ).distinct()
    template_shingles = materialize(
        template_shingles.withColumn("template", monotonically_increasing_id())
    )

    pieces = _explode_windows(template_shingles.drop("license"), scan.piece_shingles, 1)
    is_full_piece = (
        F.size(array_distinct(array(*_window_shingle_columns(pieces))))
        == scan.piece_shingles
    )
    band_keys = when(is_full_piece, array("both")).otherwise(array("one", "two"))
    lsh_index = _minhash_bands(pieces, scan).select(
        "template", explode(band_keys).alias("key")
    )
    candidates = materialize(
        _minhash_bands(
            _explode_windows(
                _with_shingles(texts, scan), scan.window_shingles, scan.step
            ),
            scan,
        )
        .select("doc_id", explode(array("one", "two", "both")).alias("key"))
        .join(with_join_hint(lsh_index.distinct()), "key")
        .groupBy("doc_id")
        .agg(collect_set("template").alias("templates"))
    )

    candidate_docs = _with_shingles(
        texts.join(
            with_join_hint(candidates, _sum_array_sizes(candidates, "templates")),
            "doc_id",
        ),
        scan,
    )
    template_sets = template_shingles.select(
        "template", "license", array_distinct("shingles").alias("wanted")
    )
    is_subsumed = "other.containment > own.containment AND size(array_except(own.found, other.found)) = 0"
    return (
        candidate_docs.withColumn("template", explode("templates"))
        .join(
            with_join_hint(template_sets, _sum_array_sizes(template_sets, "wanted")),
            "template",
        )
        .selectExpr(
            "doc_id",
            "license",
            "array_intersect(shingles, wanted) AS found",
            "size(wanted) AS wanted",
        )
        .withColumn("containment", F.size("found") / col("wanted"))
        .filter(col("containment") >= scan.containment)
        .groupBy("doc_id")
        .agg(collect_list(struct("license", "containment", "found")).alias("matches"))
        .selectExpr(
            "doc_id",
            f"inline(filter(matches, own -> NOT exists(matches, other -> {is_subsumed})))",
        )
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"))
    )


def _with_shingles(rows: DataFrame, scan: LicenseScanConfig) -> DataFrame:
    tokenized = rows.withColumn("words", casefolded_words("text"))
    return tokenized.withColumn(
        "shingles", hash_shingles("words", scan.shingle_words)
    ).drop("text", "words")


def _explode_windows(rows: DataFrame, length: int, step: int) -> DataFrame:
    """Return one row per sliding ``window`` of shingles, stopping at the first window that reaches the end.

    A non-empty array with fewer than ``length`` shingles produces a single window.
    """
    num_shingles = F.size("shingles")
    starts = index_range(
        least(num_shingles, greatest(num_shingles - length + step, lit(1))), step
    )

    def build_window(start: Column) -> Column:
        return struct(
            *(
                get("shingles", least(start + i, num_shingles - 1)).alias(f"s{i}")
                for i in range(length)
            )
        )

    return rows.withColumn("window", explode(transform(starts, build_window)))


def _window_shingle_columns(windows: DataFrame) -> list[Column]:
    return [col("window")[name] for name in windows.schema["window"].dataType.names]


def _minhash_bands(windows: DataFrame, scan: LicenseScanConfig) -> DataFrame:
    """Return one row per window and band, with MinHash values ``one`` and ``two`` and their combined key ``both``.

    The 32-bit halves of a hash are independent, so swapping them gives the band's second permutation of the shingles.
    """
    hashes = {
        f"h{i}": xxhash64(shingle.bitwiseXOR(col("band")))
        for i, shingle in enumerate(_window_shingle_columns(windows))
    }
    swapped_hashes = (expr(f"{name} << 32 | {name} >>> 32") for name in hashes)
    return (
        windows.withColumn("band", explode(lit(list(range(scan.bands)))))
        .withColumns(hashes)
        .withColumns({"one": least(*hashes), "two": least(*swapped_hashes)})
        .withColumn("both", expr("one ^ two"))
    )


def _sum_array_sizes(rows: DataFrame, array_col: str) -> int:
    return rows.agg(F.sum(F.size(array_col))).first()[0] or 0
