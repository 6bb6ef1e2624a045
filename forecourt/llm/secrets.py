"""Detect and mask credentials in text using only built-in Spark functions.

Some secrets can be identified by their pattern alone. Others, such as a short password, a username or a server
address, are only sensitive when they appear near the rest of a credential. These weak candidates are reported
only when a candidate with a complementary role is found nearby, in the same paragraph.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A Java regex for one kind of credential part. ``group`` captures the part and must end where the match ends.

    Matches are leftmost and non-overlapping; those that capture fewer than ``shortest`` characters are then
    dropped. A ``weak`` part must be paired: a secret with an identifier or an endpoint, and vice versa.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    shortest: int = 1
    weak: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_BASE64_CHAR = "[A-Za-z0-9+/]"

STANDALONE_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}({_VALUE_CHAR}+)",
        2,
        12,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]+", shortest=18),
    Detector("hex", SECRET, "[0-9a-f]{16,}"),
)
WEAK_DETECTORS = (
    Detector(
        "password",
        SECRET,
        rf"(?i)p(?:assword|asswd|wd){_ASSIGNMENT_OPERATOR}({_VALUE_CHAR}{{4,11}})(?!{_VALUE_CHAR})",
        1,
        weak=True,
    ),
    Detector(
        "random",
        SECRET,
        rf"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{24}})(?={_BASE64_CHAR}*[0-9])(?={_BASE64_CHAR}*[a-z])(?={_BASE64_CHAR}*[A-Z]){_BASE64_CHAR}+=*",
        weak=True,
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|client_?id){_ASSIGNMENT_OPERATOR}([\w.@-]+)",
        1,
        3,
        weak=True,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:://|(?:host|server){_ASSIGNMENT_OPERATOR}(?!\w+://))([\w.:@%-]*\w)",
        1,
        4,
        weak=True,
    ),
)
_PARAGRAPH_BREAK = Detector("break", "break", r"\n[\x20\t\r]*\n")

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def find_secrets(
    docs: DataFrame,
    *,
    detectors: Sequence[Detector] = STANDALONE_DETECTORS + WEAK_DETECTORS,
    reach: int = 200,
    whole_matches: Collection[str] = (),
) -> DataFrame:
    """Add a ``secrets`` array with each finding's ``kind``, ``start`` and ``end``, sorted by start, then detector.

    Offsets are zero-based code points, and the end is exclusive. Parts are paired if they are at most ``reach``
    characters apart with no blank line between them. Pairing shuffles only offsets, never the secret values.
    A finding spans only the captured part, except for kinds in ``whole_matches``, where it spans the full match.

    Null or empty text yields an empty array. Each row gets the findings for its own text, even with null or
    duplicate ids. An existing ``secrets`` column is replaced; all other columns are preserved.
    """
    if reach < 1 or not detectors:
        raise ValueError("A scan needs a positive reach and at least one detector")
    keyed_docs = docs.drop("secrets").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    candidates = materialize(
        _find_candidates(
            keyed_docs.select(
                *_DOCUMENT_KEYS, F.col("row.text").cast("string").alias("text")
            ),
            detectors,
        )
    )
    kinds = F.lit([detector.kind for detector in detectors])
    start = F.when(
        kinds[F.col("detector")].isin(list(whole_matches)), F.col("match_start")
    ).otherwise(F.col("start"))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(start.alias("start"), "detector", "end"))
    )

    def to_finding(span: Column) -> Column:
        return F.struct(
            kinds[span.detector].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    reported = candidates.where(~F.col("weak")).unionByName(
        _find_paired_weak_parts(candidates, reach)
    )
    # Materialize the findings so Spark knows their size before deciding whether the join must shuffle the texts.
    findings = materialize(
        reported.groupBy(*_DOCUMENT_KEYS).agg(
            F.transform(sorted_spans, to_finding).alias("secrets")
        )
    )
    return lookup_join(keyed_docs, findings, _DOCUMENT_KEYS, match_nulls=True).select(
        "row.*",
        F.coalesce("secrets", F.array().cast(_FINDINGS_SCHEMA)).alias("secrets"),
    )


def masked(
    text_col: str = "text", secrets_col: str = "secrets", mask: str = "[SECRET]"
) -> Column:
    """Replace each run of overlapping or adjacent findings in the text with a single ``mask``.

    Text without findings, including null, is returned unchanged. Slicing is done in UTF-32 because each UTF-8
    slice would scan from the start of the text, which takes quadratic time on a credential dump.
    """

    def apply_mask(utf32_bytes: Column) -> Column:
        starts = F.array_append(
            F.col(secrets_col).start, F.floor(F.length(utf32_bytes) / 4) + 1
        )
        ends = F.array_prepend(
            F.sort_array(F.col(secrets_col).end), F.lit(-1).cast("long")
        )
        # With starts and ends both sorted, the unmasked segments run exactly from end n to start n + 1.
        unmasked = F.zip_with(
            ends,
            starts,
            lambda end, start: F.when(
                end < start, _utf32_substring(utf32_bytes, end, start)
            ),
        )
        return F.array_join(unmasked, mask)

    encoded_once = F.array(F.encode(text_col, "UTF-32"))
    return F.when(
        F.size(secrets_col) > 0, F.transform(encoded_once, apply_mask)[0]
    ).otherwise(F.col(text_col))


def _utf32_substring(utf32_bytes: Column, start: Column, end: Column) -> Column:
    """Decode a code point range of UTF-32 bytes. A BOM is prepended so decoding never strips one from the text."""
    clamped_start = F.greatest(start, F.lit(0))
    byte_slice = utf32_bytes.substr(
        (4 * clamped_start + 1).cast("int"), (4 * (end - clamped_start)).cast("int")
    )
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), byte_slice), "UTF-32")


def _find_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per candidate, with its offsets and paragraph index."""
    matches = [F.col(f"matches_{index}") for index in range(len(detectors))]
    matched = texts.withColumns(
        {
            f"matches_{index}": _extract_matches(detector)
            for index, detector in enumerate(detectors)
        }
    )
    breaks = F.when(F.size(F.concat(*matches)) > 1, _extract_matches(_PARAGRAPH_BREAK))
    detector_matches = zip(
        [*detectors, _PARAGRAPH_BREAK], [*matches, breaks], strict=True
    )
    deltas = F.flatten(
        F.array_compact(
            F.array(
                *(
                    _match_end_deltas(index, *pair)
                    for index, pair in enumerate(detector_matches)
                )
            )
        )
    )
    detector_window = Window.partitionBy(*_DOCUMENT_KEYS, "detector").orderBy("pos")
    document_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    is_break = F.col("role") == _PARAGRAPH_BREAK.role
    return (
        matched.select(*_DOCUMENT_KEYS, F.posexplode(deltas))
        .select(*_DOCUMENT_KEYS, "pos", "col.*")
        .distinct()
        .withColumn("end", F.sum("advance").over(detector_window))
        .where("long_enough")
        .withColumns(
            {
                "start": F.col("end") - F.col("size"),
                "match_start": F.col("end") - F.col("match_size"),
            }
        )
        .withColumn("paragraph", F.count_if(is_break).over(document_window))
        .where(~is_break)
        .select(
            *_DOCUMENT_KEYS,
            "paragraph",
            "detector",
            "role",
            "weak",
            "match_start",
            "start",
            "end",
        )
    )


def _extract_matches(detector: Detector) -> Column:
    return F.regexp_extract_all("text", F.lit(detector.pattern), 0)


def _match_end_deltas(
    detector_index: int, detector: Detector, matches: Column
) -> Column:
    """Compute each match's end offset relative to the previous one, as Spark has no function listing match offsets."""

    def build_delta(match: Column, gap: Column) -> Column:
        size = F.length(
            F.regexp_extract(match, detector.pattern, detector.group)
            if detector.group
            else match
        )
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.weak).alias("weak"),
            (F.length(gap) + F.length(match)).alias("advance"),
            size.alias("size"),
            F.length(match).alias("match_size"),
            (size >= detector.shortest).alias("long_enough"),
        )

    return F.when(
        F.size(matches) > 0,
        F.zip_with(matches, F.split("text", detector.pattern), build_delta),
    )


def _find_paired_weak_parts(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates with a complementary candidate within ``reach``, using a binned interval join.

    A search interval is wider than a bin, so it overlaps a candidate in a bin if and only if it overlaps the bin's
    hull (the bounding interval of its candidates). Joining on hulls keeps the cost linear even for dense candidates.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / reach), F.floor(end / reach))
        ).alias("cell")

    join_keys = [*_DOCUMENT_KEYS, "paragraph", "cell", "serves_secrets"]
    low = F.col("start") - reach
    high = F.col("end") + reach
    hulls = (
        candidates.select(
            "*",
            explode_bins(F.col("start"), F.col("end")),
            (F.col("role") != SECRET).alias("serves_secrets"),
        )
        .groupBy(*join_keys)
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    probes = candidates.where("weak").select(
        "*", explode_bins(low, high), (F.col("role") == SECRET).alias("serves_secrets")
    )
    joined = lookup_join(probes, hulls, join_keys, match_nulls=True)
    return (
        joined.where((F.col("hull_start") <= high) & (F.col("hull_end") >= low))
        .select(*candidates.columns)
        .distinct()
    )
