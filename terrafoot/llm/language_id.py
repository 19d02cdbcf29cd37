"""Language identification by compression.

Every learned language has a raw-content zstandard dictionary: a few kilobytes
of its own text. A text is compressed with each dictionary in turn, and the one
that makes it smallest names the language. When the two smallest sizes lie
too close together for the text's length, it is rejected: it is in several
languages, or in none that was learned.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_LEVEL, _BLOCK = 5, 4096
#: Blank space after a text: without it, the library stores texts of a few words uncompressed.
_TAIL = b" " * 32
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str | None) -> bytes:
    """Lower-cased words of a text; empty when it has no letter."""
    words = _NOT_LETTERS.sub(" ", text or "").lower()
    return words.encode("utf-8", "surrogatepass") if any(map(str.isalpha, words)) else b""


def learn(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    dictionary_bytes: int = 8192,
    excerpt_chars: int = 256,
) -> dict[str, bytes]:
    """Dictionary of each language in ``lang_col``.

    A dictionary is filled with excerpts of texts picked evenly by hash, so
    what reaches the driver is bounded by ``dictionary_bytes`` and the number of
    languages, whatever the size of the table. Rows without text or
    language are left out; equal excerpts count once.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = 8 * dictionary_bytes // excerpt_chars
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, wanted / n)]), F.col("lang"))
    # each partition numbers its own rows, so that copies of one text are picked no more often than others
    pick = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30))
    picked = rows.withColumn("pick", pick).where(F.col("pick") < share * (1 << 30)) if sizes else rows.withColumn("pick", pick)
    sample = picked.select("lang", "pick", F.substring("text", 1, excerpt_chars).alias("text"))
    excerpts: dict[str, dict[bytes, None]] = defaultdict(dict)
    for row in sorted(sample.limit(4 * wanted * max(1, len(sizes))).collect()):
        excerpts[row.lang][_letters(row.text)] = None
    dictionaries = {lang: b" ".join(found)[:dictionary_bytes] for lang, found in sorted(excerpts.items())}
    return {lang: content for lang, content in dictionaries.items() if content.strip()}


def classifier(dictionaries: dict[str, bytes], min_margin: float = 0.02) -> Callable[[Column], Column]:
    """Column function from a text to a struct ``(lang, score, rejected)``.

    ``score`` is the weight 2^-size of the chosen language among all: 1/2 when two
    tie, near 1 from a few bytes of difference on. ``rejected`` marks texts
    whose best two sizes are equal or differ by less than the share ``min_margin`` of
    the smaller one. A null text, or
    one without any letter, is ``und`` with score 0 and rejected; so is every text
    when nothing was learned. Ties go to the first language by name. Long texts
    are compressed block by block, all of them.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = {}
        for lang, content in dictionaries.items():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=_LEVEL)
            compress[lang] = zstandard.ZstdCompressor(
                dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False
            ).compress

        def one(text: str | None) -> tuple[str, float, bool]:
            words = _letters(text)
            if not words or not compress:
                return UNDETERMINED, 0.0, True
            words += _TAIL
            blocks = [words[i : i + _BLOCK] for i in range(0, len(words), _BLOCK)]
            sizes = sorted((sum(len(f(b)) for b in blocks), lang) for lang, f in compress.items())
            least, lang = sizes[0]
            weight = sum(2.0 ** max(least - size, -1000) for size, _ in sizes)
            return lang, 1 / weight, len(sizes) > 1 and sizes[1][0] - least < max(1, min_margin * least)

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "rejected"])

    return classify
