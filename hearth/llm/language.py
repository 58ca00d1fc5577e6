"""Language identification by compression.

Each language has a dictionary of its own text. A text is compressed with every dictionary, and the one
that leaves the fewest bytes names the language. Only letters count: case, digits, punctuation and
symbols are taken out first. Texts are compressed in pieces, so that the dictionary matters as much at the
end of a long text as at its start, and all pieces count.

Dictionaries come from a bounded sample: the first ``SAMPLE_CHARS`` characters of ``SAMPLE_TEXTS`` labelled texts a
language, so that no long text crowds out the others. A text that is null or has no letter is ``und`` with score 0; on equal sizes the language first in the alphabet wins. Without any
dictionary every text is ``und``. Repeated rows are judged alike, and an empty table gives an empty result. Only
``doc_id``, ``text`` and, for the sample, ``lang`` are read, so other columns may have any name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.batches import held_out, map_texts
from hearth.sources.tables import load

SAMPLE_TEXTS = 200
SAMPLE_CHARS = 2000
DICTIONARY_BYTES = 256 * 1024
PIECE_BYTES = 2048
LEVEL = 3
#: Scores below this are too close to call.
NARROW = 0.6
NO_LANGUAGE = "und"
_LETTERS = bytes(b if b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """Words of lower-case letters joined by one space; empty if there is no letter."""
    plain = b" ".join((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split())
    if plain and not any(97 <= b < 123 for b in plain[:64]) and not any(c.isalpha() for c in text):
        return b""
    return plain


def build_dictionaries(samples: dict[str, list[str]], dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One dictionary a language, of whole texts while they fit; a lone longer text is used whole."""
    out = {}
    for language in sorted(samples):
        parts, size = [], 0
        for plain in filter(None, map(letters, samples[language])):
            if not parts or size + len(plain) < dictionary_bytes:
                parts.append(plain)
                size += len(plain) + 1
        if size >= 16:
            out[language] = b" ".join(parts)
    return out


def sample_dictionaries(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """Dictionaries from labelled documents; held-out ids are left aside."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (docs.select("doc_id", F.left("text", F.lit(SAMPLE_CHARS)).alias("text"), "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
            .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= sample_texts)
            .orderBy("lang", "place").select("lang", "text").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return build_dictionaries(samples)


class Compressors:
    """Compressors primed with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.makers = []
        for language in self.languages:
            primed = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(level=LEVEL)
            self.makers.append(zstandard.ZstdCompressor(dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False))

    def sizes(self, plain: bytes) -> np.ndarray:
        """Compressed bytes of the text with each dictionary."""
        pieces = [plain[i : i + PIECE_BYTES] for i in range(0, len(plain), PIECE_BYTES)]
        return np.array([sum(len(make.compress(p)) for p in pieces) for make in self.makers])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is: near 1 if the runner-up needs far more bytes, 0.5 on a tie of two."""
        plain = letters(text)
        if not plain or not self.makers:
            return NO_LANGUAGE, 0.0
        sizes = self.sizes(plain)
        best = int(sizes.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(sizes.min() - sizes, -60) / 2.0).sum())


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """One row per document: ``lang_pred``, ``score`` and whether the margin is wide enough to trust."""

    def judge(texts: pa.Array) -> dict[str, list]:
        compressors = Compressors(dictionaries)
        found = [compressors.predict(text.as_py()) for text in texts]
        return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found], "trusted": [f[1] >= NARROW for f in found]}

    return map_texts(docs, judge, "lang_pred string, score double, trusted boolean").withColumn("held_out", held_out())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = load(spark, tables_dir, "documents")
    return identify_language(docs, sample_dictionaries(docs)).select("doc_id", "held_out", "lang_pred", "score", "trusted")
