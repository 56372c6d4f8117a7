"""Language identification by compression.

A sample of each language's texts serves as a raw-content dictionary for
zstandard.  A text is compressed with every dictionary; the language whose
dictionary leaves the fewest bytes wins.  If the runner-up is within
``LEAST_MARGIN``, the answer is marked as not reliable.

Defined results: ``und`` with score 0 for a text that is NULL or has no
letter (numerals such as a half or a superscript two are none), and for every
text if there was nothing to learn from; equal sizes go to the language that
sorts first; repeated rows are judged alike and long texts are compressed
whole; other columns pass through unchanged.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bounds of the sample: texts of a language, and bytes of its dictionary.
SAMPLE_TEXTS, DICTIONARY_BYTES = 200, 96 << 10
#: Languages with dictionaries of full size, and compressors that exist at a time.  More languages
#: share the same number of bytes and are compared in groups, so that memory stays bounded.
LANGUAGES_AT_ONCE = 200
LEVEL = 6
LEAST_MARGIN = 0.02
_NOISE = bytes(b for b in range(128) if not (chr(b).isalpha() or chr(b) in " '\n"))


def letters(text: str) -> bytes:
    """A text in lower case as UTF-8, without ASCII digits, marks and symbols."""
    return text.lower().encode("utf-8", "replace").translate(None, _NOISE)


def learn_dictionaries(docs: DataFrame, learn_from: Column, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """For every language a dictionary from a bounded sample of the rows that satisfy ``learn_from``.

    The sample takes the texts whose hashes are smallest, so it does not
    depend on the order of rows; each text gives at most its share of the dictionary,
    from a place in the text that its hash picks, because openings are often shared.
    """
    labelled = docs.where(learn_from & F.col(lang_col).isNotNull())
    languages = labelled.select(lang_col).distinct().count()
    size = max(1, DICTIONARY_BYTES * LANGUAGES_AT_ONCE // max(languages, LANGUAGES_AT_ONCE))
    most = max(1, SAMPLE_TEXTS * size // DICTIONARY_BYTES)
    share = size // most * 4
    usable = labelled.where(F.length(text_col) > 0)
    start = F.pmod(F.xxhash64(text_col, F.lit("start")), F.greatest(F.length(text_col) - share, F.lit(0)) + 1).cast("int") + 1
    sample = usable.select(F.col(lang_col).alias("lang"), F.col(text_col).substr(start, F.lit(share)).alias("text"), F.xxhash64(text_col).alias("order"))
    first = Window.partitionBy("lang").orderBy("order", "text")
    rows = (sample.withColumn("n", F.row_number().over(first))
            .where(F.col("n") <= most).orderBy("lang", "n").select("lang", "text").collect())
    found: dict[str, list[bytes]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(letters(row["text"]))
    return {lang: b"\n".join(texts)[:size] for lang, texts in found.items()}


def _compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    found = {}
    for lang, content in dictionaries.items():
        prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        prepared.precompute_compress(level=LEVEL)
        found[lang] = zstandard.ZstdCompressor(dict_data=prepared, write_checksum=False)
    return found


def smallest_sizes(text: str | None, compressors: dict[str, zstandard.ZstdCompressor], known: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The two smallest of the ``known`` sizes and those that ``compressors`` reach, with their languages; none without a letter."""
    if text is None or not any(map(str.isalpha, text)):
        return []
    content = letters(text)
    return sorted(known + [(len(compressor.compress(content)), lang) for lang, compressor in compressors.items()])[:2]


def decide(sizes: list[tuple[int, str]]) -> tuple[str, float, bool]:
    """Language, score (how much smaller the best result is than the next, 0 to 1) and whether that is reliable."""
    if not sizes:
        return UNKNOWN, 0.0, False
    if len(sizes) == 1:
        return sizes[0][1], 1.0, True
    margin = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], margin, margin >= LEAST_MARGIN


def identify_languages(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct (lang_pred, score, reliable) for a text column."""
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        groups = [dict(group) for group in itertools.batched(sorted(dictionaries.items()), LANGUAGES_AT_ONCE)]
        compressors = _compressors(groups[0]) if len(groups) == 1 else {}
        for texts in batches:
            sizes: list[list[tuple[int, str]]] = [[] for _ in texts]
            for group in groups:
                if len(groups) > 1:
                    compressors = _compressors(group)
                sizes = [smallest_sizes(text, compressors, known) for text, known in zip(texts, sizes, strict=True)]
            yield pd.DataFrame([decide(s) for s in sizes], columns=["lang_pred", "score", "reliable"])

    return F.pandas_udf(predict, "lang_pred string, score double, reliable boolean")(text)
