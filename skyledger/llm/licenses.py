"""Detect licence notices anywhere in a text, using only built-in SQL functions.

Texts and templates are split into overlapping windows of word shingles. A template becomes a
candidate when one of its windows shares a MinHash LSH band with a text window. Candidates are then
verified by exact containment: enough of the template's shingles must occur around the window.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.expressions import (
    complex_lit,
    create_literal_df,
    shingles,
    extract_terms,
    text_or_empty,
)
from skyledger.llm.license_templates import TEMPLATES, LicenseTemplate

DEFAULT_CONTAINMENT = 0.8
DEFAULT_RECALL = 0.999

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 6
WINDOW_STEP = 3
MAX_BAND_ROWS = 3
# The template index is broadcast. It has at most one 32-byte row per band and word.
MAX_INDEX_ROWS = 2_000_000


@dataclass(frozen=True)
class Bands:
    """LSH banding parameters: the number of bands and the rows per band for each template.

    A short notice covers only a small part of a window, so it uses fewer rows than a long one (Zhu,
    Nargesian, Pu and Miller, 2016).
    """

    count: int
    rows: tuple[int, ...]

    @classmethod
    def for_recall(
        cls, sizes: Sequence[int], containment: float, recall: float
    ) -> "Bands":
        """Return the strictest settings that reach ``recall`` for template ``sizes`` in shingles."""
        similarities = [min_guaranteed_similarity(size, containment) for size in sizes]
        num_bands = 1
        while collision_probability(min(similarities), num_bands, 1) < recall:
            num_bands += 1
        choices = range(1, MAX_BAND_ROWS + 1)
        rows_per_band = (
            max(
                n
                for n in choices
                if collision_probability(similarity, num_bands, n) >= recall
            )
            for similarity in similarities
        )
        return cls(num_bands, tuple(rows_per_band))


def collision_probability(
    similarity: float, num_bands: int, rows_per_band: int
) -> float:
    """Return the probability that two windows with this Jaccard similarity collide in any band."""
    return 1 - (1 - similarity**rows_per_band) ** num_bands


def min_guaranteed_similarity(size: int, containment: float) -> float:
    """Return a lower bound on the best window pair's similarity, assuming only word substitutions.

    At any offset, the notice spans at most ``num_windows`` adjacent windows, so one of them
    contains at least ``1 / num_windows`` of its intact shingles.
    """
    num_windows = math.ceil((size + WINDOW_STEP - 1) / WINDOW_SHINGLES)
    overlap = math.ceil(size * containment / num_windows)
    return overlap / (WINDOW_SHINGLES + min(size, WINDOW_SHINGLES) - overlap)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = DEFAULT_CONTAINMENT,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and the highest ``containment`` for each input row.

    Text without a notice, including null or empty text, has no licences and containment 0. Rows
    with the same id, including null, share their results. Other columns are ignored, and empty
    input returns an empty result.
    """
    matches = find_notices(docs, templates, containment, recall).groupBy(
        col("doc_id").alias("found_in")
    )
    matches = matches.agg(
        sort_array(collect_set("license")).alias("licenses"),
        F.max("containment").alias("containment"),
    )
    return (
        docs.select("doc_id")
        .join(matches, col("doc_id").eqNullSafe(col("found_in")), "left")
        .select(
            "doc_id",
            coalesce("licenses", array()).alias("licenses"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )
    )


def find_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = DEFAULT_CONTAINMENT,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``containment`` for each licence found in a document.

    Matching ignores case, punctuation and line breaks. Every window is looked up, but only the text
    around candidate matches is shuffled. Licences tied for best within a family are all returned.
    """
    if not templates or not 0 < containment <= 1 or not 0 < recall < 1:
        raise ValueError(
            "There must be templates, and containment and recall must be shares"
        )
    records = (
        {"template": i, **template._asdict()} for i, template in enumerate(templates)
    )
    schema = "template: int, license: string, family: string, text: string"
    notices = create_literal_df(docs.sparkSession, records, schema)
    notices = notices.withColumn("tokens", extract_terms(col("text")))
    sizes = [size for (size,) in notices.select(_shingle_count()).collect()]
    if min(sizes) < 1:
        raise ValueError(f"A template must have at least {SHINGLE_WORDS} words")
    bands = Bands.for_recall(sizes, containment, recall)
    if sum(sizes) * bands.count > MAX_INDEX_ROWS:
        raise ValueError("Too many templates for one scan; divide them between several")

    expected = array_distinct(shingles(col("tokens"), SHINGLE_WORDS)).alias("wanted")
    overlap = array_intersect("wanted", shingles(split("region", " "), SHINGLE_WORDS))
    match = struct((F.size(overlap) / F.size("wanted")).alias("containment"), "license")
    best_score = array_max("matches")["containment"]
    return (
        _retrieve_candidates(docs, notices, bands)
        .join(
            broadcast(notices.select("template", "license", "family", expected)),
            "template",
        )
        .groupBy("doc_id", "family")
        .agg(collect_set(match).alias("matches"))
        .filter(best_score >= containment)
        .select(
            "doc_id",
            inline(F.filter("matches", lambda m: m["containment"] == best_score)),
        )
        .select("doc_id", "license", "containment")
    )


def _retrieve_candidates(
    docs: DataFrame, notices: DataFrame, bands: Bands
) -> DataFrame:
    """Return each candidate ``template`` with a text ``region`` wide enough to contain it."""
    band_rows = complex_lit(bands.rows, "array<int>")[col("template")]
    index = _window_bands(notices, bands.count, step=1).select(
        "template",
        (F.size("tokens") * 1.25 + WINDOW_SHINGLES).cast("int").alias("reach"),
        *(
            when(band_rows > i, _minhash(i)).alias(f"row{i}")
            for i in range(MAX_BAND_ROWS)
        ),
    )
    # The join key is a band's first MinHash. The rest are computed only when that one matches.
    residual_conditions = (
        col(f"row{i}").isNull() | (col(f"row{i}") == _minhash(i))
        for i in range(1, MAX_BAND_ROWS)
    )
    tokenized = docs.select("doc_id", extract_terms(text_or_empty()).alias("tokens"))
    windows = _window_bands(tokenized, bands.count, WINDOW_STEP)
    candidates = windows.join(
        broadcast(index.distinct()),
        reduce(and_, residual_conditions, col("row0") == _minhash(0)),
    )
    # Align regions to a grid so that windows of the same notice deduplicate before verification.
    margin, start = col("reach"), col("start")
    region_start = greatest(start - start % margin - margin, lit(0))
    region = array_join(F.slice("tokens", region_start + 1, 3 * margin), " ")
    return candidates.select("doc_id", "template", region.alias("region")).distinct()


def _shingle_count() -> Column:
    return F.size("tokens") - (SHINGLE_WORDS - 1)


def _window_bands(df: DataFrame, num_bands: int, step: int) -> DataFrame:
    """Explode to one row per window and band. Codegen loops over them without materializing."""
    last_start = greatest(_shingle_count() - WINDOW_SHINGLES + step - 1, lit(0))

    def hash_shingle(offset: int) -> Column:
        first_token = least(col("start") + offset, _shingle_count() - 1)
        return xxhash64(*(get("tokens", first_token + i) for i in range(SHINGLE_WORDS)))

    salts = random.Random(0).sample(range(1 << 62), num_bands)
    return (
        df.withColumn("start", explode(sequence(lit(0), last_start, lit(step))))
        .withColumns({f"shingle{i}": hash_shingle(i) for i in range(WINDOW_SHINGLES)})
        .withColumn("salt", explode(lit(salts)))
    )


def _minhash(band_row: int) -> Column:
    salt = col("salt").bitwiseXOR(band_row) if band_row else col("salt")
    salted = (col(f"shingle{i}").bitwiseXOR(salt) for i in range(WINDOW_SHINGLES))
    return least(*map(xxhash64, salted))
