"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern that belongs to the rank file, 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+,
# written as tiktoken does for speed: what follows a run never makes it shorter, so it needs no way back (++).
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Characters with the Unicode property White_Space, which is what \s means above.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_SPACE = re.compile(f"[{_SPACE}]{{10000,}}")
CHUNK_CHARS = 100_000


def build_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, with the split pattern above and no special tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def split_text(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a long text where no match of the split pattern can cross the cut.

    No match goes from a character that isn't white space to one that is, so
    each such place is safe.  A very long run of white space, on which the
    pattern's look-ahead would exhaust its stack, is one match (without its
    last character if text follows) and is returned with True.
    """
    start = 0
    for run in _LONG_SPACE.finditer(text) if len(text) > 10_000 else ():
        yield from ((part, False) for part in _chunks(text[start:run.start()], chunk_chars))
        start = run.end() - (run.end() < len(text))
        yield text[run.start():start], True
    yield from ((part, False) for part in _chunks(text[start:], chunk_chars))


def _chunks(text: str, chunk_chars: int) -> Iterator[str]:
    start = 0
    while len(text) - start > chunk_chars and (cut := _BOUNDARY.search(text, start + chunk_chars)):
        yield text[start:cut.start()]
        start = cut.start()
    if start < len(text):
        yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str, chunk_chars: int = CHUNK_CHARS) -> list[int]:
    """Token ids of a whole text, equal to those of encoding it in one piece."""
    if len(text) <= min(chunk_chars, 10_000):
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for part, single in split_text(text, chunk_chars):
        ids += encoding._encode_single_piece(part) if single else encoding.encode_ordinary(part)
    return ids


def encode_texts(docs: DataFrame, rank_file: str | None = None, text: str = "text") -> DataFrame:
    """Encode and decode the column ``text`` of every row.

    Adds ``token_ids`` (array of int), ``n_tokens`` (long), ``ids_sha256`` (of
    the ids as little-endian unsigned 32-bit integers) and ``decoded_sha256``
    (of the bytes that the ids decode to); a column that already has one of
    these names is replaced.  A NULL text counts as empty and gives no tokens.
    Rows are kept as they are, repeated ones too.

    The rank file (one megabyte, by default in the folder TOKENIZER_DIR) is
    read once and sent to the executors, which need no local copy.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    added = StructType.fromDDL("token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    source = docs.drop(*added.names)
    kept = source.columns
    schema = StructType(source.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = build_encoding(ranks.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids, counts, id_hashes, text_hashes = [], [], [], []
                for value in batch.column(kept.index(text)):
                    encoded = encode(encoding, value.as_py() or "")
                    tokens = pa.array(encoded, pa.int32())
                    packed = tokens.buffers()[1].to_pybytes()[:4 * len(tokens)] if len(tokens) else b""
                    ids.append(tokens)
                    counts.append(len(tokens))
                    id_hashes.append(hashlib.sha256(packed).hexdigest())
                    text_hashes.append(hashlib.sha256(encoding.decode_bytes(encoded)).hexdigest())
                offsets = pa.array([0, *_running(counts)], pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(ids or [pa.array([], pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists, pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()),
                     pa.array(text_hashes, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)


def _running(counts: list[int]) -> Iterator[int]:
    total = 0
    for n in counts:
        total += n
        yield total
