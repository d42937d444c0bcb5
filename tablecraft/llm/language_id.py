"""Language identification by compression.

A text is compressed once per language, each time with a zstandard dictionary of raw text
in that language. The language whose dictionary gives the smallest result is the answer,
and how much smaller it is than the next one says how sure the answer is. A dictionary helps
only near the start of what is compressed, so long texts are compressed in pieces that each
start afresh; otherwise the difference would vanish with length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import kept, map_batches, shared, slices

UNKNOWN = "und"
# Each language's dictionary comes from about this many labelled rows, of which the first
# characters are taken, and holds at most this many bytes.
SAMPLE_ROWS = 300
SAMPLE_CHARS = 2000
DICTIONARY_BYTES = 112_000
LEVEL = 5
PIECE_BYTES = 16_384
# Texts whose best and second language differ by less than this share are rejected.
MIN_MARGIN = 0.005
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """Lower-case words with everything between them made one space; empty without a letter."""
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    # Signs such as fractions and circled numbers count as word characters.
    return words if any(map(str.isalpha, words)) else ""


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_rows: int = SAMPLE_ROWS) -> dict[str, bytes]:
    """A dictionary of raw text for each language in ``labelled``.

    Rows without text or language are ignored. The sample is chosen by a hash of the row,
    about ``sample_rows`` rows per language, so what reaches the driver depends on the
    number of languages alone.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_rows / n))))
    draw = F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000)) / 1e6
    sample = (rows.where(draw < share[F.col(lang_col)])
              .select(F.col(lang_col), F.substring(F.col(text_col), 1, SAMPLE_CHARS)).collect())
    found: dict[str, list[str]] = {}
    for lang, text in sorted(map(tuple, sample)):
        found.setdefault(lang, []).append(letters_only(text))
    # Spread the sorted sample so that a dictionary that is cut keeps a cross-section.
    return {lang: "\n".join(t for i in range(7) for t in texts[i::7]).encode()[:DICTIONARY_BYTES]
            for lang, texts in found.items()}


def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list:
    import zstandard

    found = []
    for lang, raw in dictionaries:
        kind = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        kind.precompute_compress(level=LEVEL)
        found.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=kind, write_content_size=False)))
    return found


def classify(text: str | None, compressors: list) -> tuple[str, float]:
    """The language of ``text`` and by what share it beats the second best."""
    letters = letters_only(text or "").encode()
    if not letters or not compressors:
        return UNKNOWN, 0.0
    pieces = [letters[i:i + PIECE_BYTES] for i in range(0, len(letters), PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors)
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                       min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add lang_pred, score (0 to 1) and accepted to every row.

    Only the text is looked at. A text that is null or has no letter is ``und`` with score
    0 and not accepted; ties go to the language first in the alphabet and are not accepted.
    Input columns of those names are replaced.
    """
    learned = shared(docs.sparkSession, tuple(sorted(dictionaries.items())))
    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    at = rest.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = kept(learned.value, lambda: _compressors(learned.value))
        for batch in slices(batches):
            found = [classify(t, compressors) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[0] != UNKNOWN and f[1] >= min_margin and f[1] > 0 for f in found], pa.bool_())],
                names=[*batch.schema.names, "lang_pred", "score", "accepted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema)
    return map_batches(docs.select(*rest), predict, f"{fields}, lang_pred string, score double, accepted boolean")
