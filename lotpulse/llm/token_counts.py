"""Token counts of whole texts with a SentencePiece model, without keeping the tokens.

Texts are cut into pieces at safe boundaries and the pieces are encoded in batches of about
equal bytes, so neither one very long text nor a run of them makes a batch large. A boundary
is safe before a space that stands between two other characters when no vocabulary entry
holds a space after another character: no merge can then cross it. The space itself is left
out of the second piece, because the model puts one before every text that it encodes.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotpulse.llm.arrow_rows import add_columns, read_documents

PIECE_CHARS = 1 << 14
BATCH_CHARS = 1 << 18
TOKEN_LIMIT = 4096

_SPACE = "▁"
_BOUNDARY = re.compile(f"(?<=[^\\s{_SPACE}]) (?=[^\\s{_SPACE}])")


@functools.lru_cache(maxsize=2)
def _load(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The model, and whether texts can be cut at spaces."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    plain = [_SPACE + "a", _SPACE + "b"]
    return processor, (not any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces)
                       and "".join(processor.encode("a b", out_type=str)) == "".join(plain))


def split_text(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a text at the first safe boundary after every ``size`` characters."""
    pieces, at = [], 0
    while len(text) - at > size and (cut := _BOUNDARY.search(text, at + size)):
        pieces.append(text[at:cut.start()])
        at = cut.end()
    return [*pieces, text[at:]]


def count_tokens(docs: DataFrame, model_path: str, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Null and empty texts have 0 of both. Repeated rows are counted each. The model file is
    read where this function is called and travels to the workers with the job.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def start():
        processor, can_cut = _load(model)

        def count(texts: pa.Array) -> list[pa.Array]:
            counts, pieces, owners, size = np.zeros(len(texts), np.int64), [], [], 0

            def flush():
                lengths = [len(ids) for ids in processor.encode(pieces, num_threads=1)]
                np.add.at(counts, owners, lengths)
                pieces.clear()
                owners.clear()

            for row, value in enumerate(texts.to_pylist()):
                for piece in (split_text(value) if can_cut else [value]) if value else []:
                    pieces.append(piece)
                    owners.append(row)
                    size += len(piece)
                    if size >= BATCH_CHARS:
                        flush()
                        size = 0
            if pieces:
                flush()
            n_bytes = pyarrow.compute.fill_null(pyarrow.compute.binary_length(texts), 0).cast(pa.int64())
            return [n_bytes, pa.array(counts)]

        return count

    new = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return add_columns(docs, text, list(keep), new, start)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (count_tokens(read_documents(spark, data_dir), model)
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))
