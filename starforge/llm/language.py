"""Language identification by compression.

A text compresses best with a dictionary of its own language. For every language a raw-content
zstandard dictionary is cut from sampled texts; a text is encoded with each of them, and the
language of the smallest encoding wins. How much smaller it is than the runner-up is the margin;
a narrow margin means that the text shows no clear language.

Whole texts are encoded, in blocks, so that a long text is compared with the dictionary throughout
and not mostly with itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The answer for texts without any letter.
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """One dictionary per language, languages in order of how common they are."""

    dictionaries: dict[str, bytes]
    level: int = 4
    block: int = 4096

    @cached_property
    def sizes(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its encoded size under every language."""
        tools = []
        for content in self.dictionaries.values():
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(compression_params=zstandard.ZstdCompressionParameters.from_level(
                self.level, source_size=self.block, dict_size=len(content)))
            tools.append(zstandard.ZstdCompressor(level=self.level, dict_data=d, write_content_size=False,
                                                  write_checksum=False, write_dict_id=False).compress)

        def measure(text: str) -> np.ndarray:
            data = text.lower().encode("utf-8", "replace")
            blocks = [data[i:i + self.block] for i in range(0, len(data), self.block)]
            return np.array([sum(len(encode(b)) for b in blocks) for encode in tools])

        return measure


def fit_languages(
    texts: DataFrame, *, text: str = "text", lang: str = "lang", sample: int = 256,
    dictionary_bytes: int = 65_536, most_languages: int = 1000,
) -> LanguageModel:
    """Cut one dictionary per language from excerpts of ``sample`` texts each, or of all its texts if there are fewer.

    Rows without a text or a language are ignored. Texts are picked by their hash, copies once, and so is the
    place of the excerpt within the whole text, so equal input gives equal dictionaries. Every excerpt has
    its share of the ``dictionary_bytes``, however many bytes a language's letters take. The ``most_languages``
    most common languages are learned; texts of rarer ones go to whichever of these is closest.
    """
    known = texts.select(F.lower(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    counts = {r.lang: r for r in known.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")).orderBy(F.desc("rows"), "lang").limit(most_languages).collect()}
    if not counts:
        return LanguageModel({})
    # Twice the texts wanted are expected to pass; the limit per language is set below.
    share = F.element_at(F.create_map(*[F.lit(x) for k, r in counts.items() for x in (k, min(1.0, 2 * (sample + 16) / r.texts))]), F.col("lang"))
    excerpt = dictionary_bytes // sample - 1
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64(F.lit("start"), "text"), F.greatest(F.length("text") - excerpt, F.lit(0)) + 1).cast("int") + 1
    picked = (known.where(place < share).select("lang", F.substring("text", start, F.lit(excerpt)).alias("text"), F.xxhash64("text").alias("h"))
              .distinct().collect())
    found: dict[str, list[bytes]] = {k: [] for k in counts}
    # full excerpts first
    for r in sorted(picked, key=lambda r: (-len(r.text), r.h)):
        if len(found[r.lang]) < sample:
            found[r.lang].append(r.text.encode("utf-8", "replace")[:excerpt].decode("utf-8", "ignore").encode())
    return LanguageModel({k: b" ".join(v).ljust(8) for k, v in found.items()})


def language(spark: SparkSession, model: LanguageModel, least_margin: float = 0.002
             ) -> Callable[[str | Column], Column]:
    """A column function: a text's ``lang_pred``, ``score`` and ``clear``.

    ``score`` is the margin: the part of the runner-up's size that the winner saves, from 0 to 1 (1 if
    only one language is known). ``clear`` is false where the margin is below ``least_margin``. Equal sizes go to the more common
    language. A null text, or one without any letter, is ``und`` with score 0 and never clear.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, clear boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = list(shared.value.dictionaries)
        sizes = shared.value.sizes

        def one(text: str | None) -> tuple[str, float, bool]:
            if not names or text is None or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, False
            size = sizes(text)
            best = int(size.argmin())
            rest = np.delete(size, best)
            score = float(1 - size[best] / rest.min()) if len(rest) else 1.0
            return names[best], score, score >= least_margin

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score", "clear"])

    return judge
