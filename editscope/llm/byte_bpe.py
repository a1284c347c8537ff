"""Byte-level BPE tokens of whole texts, and back, by recursive queries in each partition.

A text is cut into words by the vocabulary's split pattern. The distinct words of a
slice become rows (word, position, token), one per byte. A recursive query joins
neighbouring tokens with the merge table and contracts each word's pair of lowest
rank, leftmost first, until no pair is left. Decoding joins tokens with their bytes
and concatenates them in order.

Spark partitions the texts; DuckDB runs inside a task over one slice of bounded
size, in memory and on one thread. Token ids are packed: four bytes each,
unsigned, little-endian (``numpy.frombuffer(ids, "<u4")``).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.llm.text_codes import gram_hashes

# How this family of vocabularies cuts a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 2 << 20    # of text whose new words are encoded together
SLICE_TOKENS = 1 << 18   # decoded together
CACHE_BYTES = 64 << 20   # of encoded words that a task remembers
LONG = 128               # bytes from which a word contracts many pairs at once

_LAST_ROUND = """
SELECT word, token FROM step JOIN (SELECT word, max(round) AS round FROM step GROUP BY word) USING (word, round) ORDER BY pos
"""
_PAIRS = """
  SELECT a.word, a.pos, a.after, b.after AS last, m.merged
  FROM step a JOIN step b ON a.after = b.pos JOIN merges m ON m.first = a.token AND m.second = b.token
"""
# One pair a round and word. ``after`` is the position of the next token; positions
# run through all words, with a gap between two. ``pair`` holds rank and position.
CONTRACT = f"""
WITH RECURSIVE step(round, word, pos, token, after) AS (
  SELECT 0, word, pos, token, pos + 1 FROM bytes
  UNION ALL
  (WITH least AS (SELECT word, min(pair) AS pair, arg_min(after, pair) AS gone, arg_min(last, pair) AS last
                  FROM (SELECT *, merged::BIGINT << 32 | pos AS pair FROM ({_PAIRS})) GROUP BY word)
   SELECT round + 1, word, pos, CASE WHEN pos = pair & 4294967295 THEN (pair >> 32)::INT ELSE token END,
          CASE WHEN pos = pair & 4294967295 THEN last ELSE after END
   FROM step JOIN least USING (word) WHERE pos <> gone))
{_LAST_ROUND}"""
# Long words contract every place of the lowest pair in one round; of places that
# overlap, every second one from the left. Where the new token would form a pair
# that ranks even lower (``urgent``), only the leftmost place is taken, as above.
CONTRACT_LONG = f"""
WITH RECURSIVE step(round, word, pos, token, after) AS (
  SELECT 0, word, pos, token, pos + 1 FROM bytes
  UNION ALL
  (WITH pair AS ({_PAIRS}),
        least AS (SELECT word, min(merged) AS merged FROM pair GROUP BY word),
        hit AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY pos) AS place, lag(after) OVER (PARTITION BY word ORDER BY pos) AS reach
                FROM pair JOIN least USING (word, merged)),
        early AS (SELECT h.word FROM hit h JOIN step s ON s.word = h.word AND s.pos = h.last
                  JOIN urgent u ON u.first = h.merged AND u.second IN (s.token, h.merged)
                  UNION
                  SELECT h.word FROM hit h JOIN step s ON s.word = h.word AND s.after = h.pos JOIN urgent u ON u.first = s.token AND u.second = h.merged),
        taken AS (SELECT * FROM (SELECT *, max(CASE WHEN reach = pos THEN 0 ELSE place END) OVER (PARTITION BY word ORDER BY pos) AS head FROM hit)
                  WHERE place = 1 OR ((place - head) % 2 = 0 AND word NOT IN (SELECT word FROM early)))
   SELECT s.round + 1, s.word, s.pos, coalesce(t.merged, s.token), coalesce(t.last, s.after)
   FROM step s JOIN least USING (word) LEFT JOIN taken t ON t.word = s.word AND t.pos = s.pos
   WHERE NOT EXISTS (SELECT 1 FROM taken g WHERE g.word = s.word AND g.after = s.pos)))
{_LAST_ROUND}"""
JOIN_BYTES = "SELECT text, string_agg(hex, '' ORDER BY pos) AS hex FROM tokens JOIN vocabulary USING (token) GROUP BY text"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a rank file: one line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Coder:
    """The vocabulary as DuckDB tables, for one task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.known: dict[str, bytes] = {}
        self.held = 0

    def prepare_encoding(self) -> None:
        """The merge table: every way to join two tokens into a third."""
        ranks = self.ranks
        rows = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        first, second, merged = np.array(rows, np.int32).reshape(-1, 3).T
        self._table("merges", first=first, second=second, merged=merged)
        self.db.execute("CREATE TABLE urgent AS SELECT * FROM merges WHERE merged < greatest(first, second)")
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        sizes = {}
        for token in ranks:
            sizes.setdefault(len(token), []).append(token)
        self.by_size = {n: np.sort(gram_hashes(np.frombuffer(b"".join(tokens), np.uint8).astype(np.uint32), n)[::n])
                        for n, tokens in sizes.items() if n > 1}

    def _table(self, name: str, **columns: np.ndarray) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _pieces(self, word: bytes) -> list[bytes]:
        """A long word cut wherever no token of the vocabulary can reach across."""
        codes = np.frombuffer(word, np.uint8).astype(np.uint32)
        depth = np.zeros(len(codes) + 1, np.int64)
        for size, tokens in self.by_size.items():
            at = np.flatnonzero(np.isin(gram_hashes(codes, size)[:max(0, len(codes) - size + 1)], tokens))
            np.add.at(depth, at + 1, 1)
            np.add.at(depth, at + size, -1)
        cuts = [0, *(np.flatnonzero(np.cumsum(depth)[1:-1] == 0) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _contract(self, words: list[bytes], query: str) -> list[bytes]:
        """Packed ids of each word."""
        if not words:
            return []
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        pos = np.arange(len(word)) + word
        self._table("bytes", word=word, pos=pos.astype(np.int32), token=self.byte[np.frombuffer(b"".join(words), np.uint8)])
        found = self.db.sql(query).to_arrow_table()
        ids, ends = found["token"].to_numpy().astype("<u4").tobytes(), np.searchsorted(found["word"].to_numpy(), np.arange(len(words) + 1)) * 4
        return [ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def learn(self, words: set[str]) -> None:
        """Encode words not seen before."""
        short, long = [], []
        for word in words:
            raw = word.encode()
            rank = self.ranks.get(raw)
            self.held += len(raw) + 100
            if rank is not None:  # a word of the vocabulary is its own token, whatever its merges
                self.known[word] = rank.to_bytes(4, "little")
            else:
                (long if len(raw) >= LONG else short).append((word, raw))
        for (word, _), ids in zip(short, self._contract([raw for _, raw in short], CONTRACT)):
            self.known[word] = ids
        pieces = [self._pieces(raw) for _, raw in long]
        distinct = list(dict.fromkeys(p for row in pieces for p in row))
        ids = dict(zip(distinct, self._contract(distinct, CONTRACT_LONG)))
        for (word, _), row in zip(long, pieces):
            self.known[word] = b"".join(map(ids.__getitem__, row))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        cut = regex.compile(SPLIT).findall
        first = 0
        while first < len(texts):
            words, chars = [], 0
            while first + len(words) < len(texts) and chars < SLICE_CHARS:
                text = texts[first + len(words)] or ""
                words.append(cut(text))
                chars += len(text)
            if self.held > CACHE_BYTES:
                self.known, self.held = {}, 0
            self.learn(set().union(*words).difference(self.known))
            for row in words:
                yield b"".join(map(self.known.__getitem__, row))
            first += len(words)

    def prepare_decoding(self) -> None:
        self._table("vocabulary", token=np.array(list(self.ranks.values()), np.int64), hex=pa.array([t.hex() for t in self.ranks]))

    def decode(self, rows: list[bytes | None]) -> Iterator[bytes]:
        """Texts are decoded in slices of tokens; a longer text continues in the next one."""
        ids = np.frombuffer(b"".join(r or b"" for r in rows), "<u4")
        text = np.repeat(np.arange(len(rows)), [len(r or b"") // 4 for r in rows])
        parts: list[list[bytes]] = [[] for _ in rows]
        for k in range(0, len(ids), SLICE_TOKENS):
            own = text[k:k + SLICE_TOKENS]
            self._table("tokens", text=own, pos=np.arange(len(own)), token=ids[k:k + SLICE_TOKENS].astype(np.int64))
            for t, joined in self.db.sql(JOIN_BYTES).fetchall():
                parts[t].append(bytes.fromhex(joined))
        return map(b"".join, parts)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the packed token ids of every whole text, without special tokens.

    Null and empty texts have no tokens (empty, not null). An existing column
    ``ids_col`` is replaced; all others pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _Coder(shared.value)
        coder.prepare_encoding()
        for texts in batches:
            yield pa.array(coder.encode(texts.to_pylist()), pa.binary())

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_tokens(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; nulls have none, nor do ids outside the vocabulary.

    An existing column ``bytes_col`` is replaced; all others pass unchanged.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _Coder(shared.value)
        coder.prepare_decoding()
        for ids in batches:
            yield pa.array(coder.decode(ids.to_pylist()), pa.binary())

    return tokens.withColumn(bytes_col, decode(F.col(ids_col)))
