"""Encoding texts into SentencePiece ids and back.

An Aho-Corasick automaton over all pieces reads a word once. At each position it
reports every piece that ends there, and each is tried as the last piece up to
that position. With a unigram vocabulary the best sum of scores wins, as Viterbi
decoding does. With a merge (BPE) vocabulary the one piece wins that merging would
leave next to the piece before it, so ids equal those of merging step by step.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ledgerline.llm.batches import text_slices

#: Stands for a space inside pieces.
MARK = "▁"
#: Encoded words a worker remembers before it starts afresh.
REMEMBERED = 300_000


@dataclass
class Vocabulary:
    """Pieces by id with their scores. ``kind`` is ``bpe`` or ``unigram``.

    ``raw`` has the id of each byte, for characters that no piece contains; without
    such ids these characters become ``unknown``.
    """

    pieces: list[str]
    scores: list[float]
    usable: list[bool]
    raw: list[int]
    unknown: int = 0
    kind: str = "bpe"
    _state: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_state": {}}

    def _merge(self, word: str) -> tuple[list[str], list, list]:
        """Merge neighbours step by step, best score first and leftmost among equals.

        Returns the parts that remain, and how the first and the last part grew: each
        form it had, with the lowest score among the merges until its next form.
        """
        ids, parts = self._ids(), list(word)
        edges = [[[parts[0], -np.inf]], [[parts[-1], -np.inf]]]
        lowest = [np.inf, np.inf]
        while True:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                found = ids.get(parts[i] + parts[i + 1])
                if found is not None and self.scores[found] > best:
                    best, at = self.scores[found], i
            if at < 0:
                return parts, *edges
            touched = at == 0, at == len(parts) - 2
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            for side in (0, 1):
                lowest[side] = min(lowest[side], best)
                if touched[side]:
                    edges[side][-1][1] = lowest[side]
                    edges[side].append([parts[-side], -np.inf])
                    lowest[side] = np.inf

    def _ids(self) -> dict[str, int]:
        if "ids" not in self._state:
            self._state["ids"] = {p: i for i, (p, ok) in enumerate(zip(self.pieces, self.usable)) if ok}
        return self._state["ids"]

    def _automaton(self):
        if "automaton" not in self._state:
            automaton = ahocorasick.Automaton()
            grown = self._state["grown"] = {}
            for piece, i in self._ids().items():
                if self.kind == "bpe":
                    parts, *grown[i] = self._merge(piece)
                    if len(parts) > 1:
                        continue  # merging never makes this piece
                automaton.add_word(piece, (len(piece), i))
            automaton.make_automaton()
            self._state |= {"automaton": automaton, "pairs": {}}
        return self._state["automaton"]

    def _beside(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces as they are when one follows the other.

        They stay apart if, while both grow, no two forms that meet make a piece whose
        merge comes before the next growth of either.
        """
        ids, grown = self._ids(), self._state["grown"]
        a, b = grown[left][1], grown[right][0]
        i = j = 0
        answer = True
        while True:
            (head, wait), (tail, delay) = a[i], b[j]
            found = ids.get(head + tail)
            if found is not None and self.scores[found] > wait and self.scores[found] >= delay:
                answer = False
                break
            if wait == delay == -np.inf:
                break
            i, j = (i + 1, j) if wait >= delay else (i, j + 1)
        pairs = self._state["pairs"]
        if len(pairs) > REMEMBERED * 4:
            pairs.clear()
        pairs[left * len(self.pieces) + right] = answer
        return answer

    def _merge_path(self, word: str) -> list[int]:
        """The piece that ends at each position and stays when the characters up to there are merged."""
        pairs, step = self._state["pairs"], len(self.pieces)
        last = [-1] * len(word)
        for end, (length, i) in self._state["automaton"].iter(word):
            if last[end] < 0:
                start = end - length
                if start < 0:
                    last[end] = i
                elif (left := last[start]) >= 0:
                    fits = pairs.get(left * step + i)
                    if fits or fits is None and self._beside(left, i):
                        last[end] = i
        return last

    def _best_path(self, word: str) -> list[int]:
        """The last piece of the best-scored split of the characters up to each position."""
        last, score = [-1] * len(word), [-np.inf] * len(word) + [0.0]  # index -1 is the start
        for end, (length, i) in self._state["automaton"].iter(word):
            if score[end - length] + self.scores[i] > score[end]:
                score[end], last[end] = score[end - length] + self.scores[i], i
        return last

    def encode_word(self, word: str) -> list[int]:
        """Ids of a run of characters without a break between pieces at its ends."""
        self._automaton()
        known = self._characters()
        if not known.issuperset(word):
            return [i for run, other in re.findall(self._state["runs"], word)
                    for i in (self.encode_word(run) if run else
                              [self.raw[b] for b in other.encode("utf-8", "surrogatepass")] if self.raw else [self.unknown])]
        last = self._merge_path(word) if self.kind == "bpe" else self._best_path(word)
        end, out = len(word), []
        while end:
            out.append(last[end - 1])
            end -= len(self.pieces[out[-1]])
        out.reverse()
        return out

    def _characters(self) -> set[str]:
        if "characters" not in self._state:
            self._state["characters"] = found = {p for p in self._ids() if len(p) == 1}
            every = re.escape("".join(sorted(found)))
            self._state["runs"] = re.compile(f"([{every}]+)|([^{every}])", re.S)
        return self._state["characters"]

    def _word_pattern(self) -> re.Pattern:
        """Runs between which no piece can lie: spaces with the letters after them, or one unknown white-space character."""
        if "words" not in self._state:
            inner = any(MARK in p.lstrip(MARK) for p in self._ids())
            alone = "".join(c for c in "\n\r\t" if not any(c in p for p in self._ids()))
            cut = f"[{alone}]|" if alone else ""
            self._state["words"] = re.compile(
                rf"{cut}[^{alone}]+" if inner and alone else ".+" if inner else rf"{cut}{MARK}*[^{MARK}{alone}]+|{MARK}+", re.S)
        return self._state["words"]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, which starts as if after a space. An empty text has none."""
        if not text:
            return []
        known = self._state.setdefault("known", {})
        out: list[int] = []
        for word in self._word_pattern().findall(MARK + text.replace(" ", MARK)):
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(word) < 64:
                    known[word] = ids
            out.extend(ids)
        return out

    def decode(self, ids) -> str:
        """The text of a list of ids; unknown and control ids leave nothing."""
        if "bytes" not in self._state:
            table = [p.replace(MARK, " ").encode("utf-8", "surrogatepass") if ok else b"" for p, ok in zip(self.pieces, self.usable)]
            for b, i in enumerate(self.raw):
                table[i] = bytes([b])
            self._state["bytes"] = table
        text = b"".join(map(self._state["bytes"].__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def load_vocabulary(model_file: str, kind: str = "bpe") -> Vocabulary:
    """Read the pieces and scores of a SentencePiece model file that needs no text normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    raw = [i for i in every if model.is_byte(i)]
    usable = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in every]
    return Vocabulary([model.id_to_piece(i) for i in every], [model.get_score(i) for i in every], usable,
                      raw if len(raw) == 256 else [], model.unk_id(), kind)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``n_tokens`` to every row of ``docs``.

    A null text gives null ids and 0 tokens, an empty one no ids. Columns of
    ``docs`` with these names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop("token_ids", "n_tokens")
    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType())),
                         StructField("n_tokens", LongType())])

    def encode(batches):
        words = shared.value
        for part in text_slices(batches, text_col, 1_000_000):
            column, texts = part.schema.get_field_index(text_col), part.column(text_col).to_pylist()
            ids = [np.array(words.encode(t or ""), np.int32) for t in texts]
            sizes = np.array([len(i) for i in ids], np.int64)
            tokens = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(np.concatenate(ids)),
                mask=part.column(column).is_null())
            yield pa.RecordBatch.from_arrays([*part.columns, tokens, pa.array(sizes)], schema.names)

    return docs.mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Add the text of ``ids_col`` to every row as ``text_col``; null ids give a null text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else shared.value.decode(x) for x in ids], dtype=object)

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every corpus document, and whether decoding them gives the text back."""
    vocabulary = load_vocabulary(model_path())
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return (decode_ids(encode_texts(docs, vocabulary), vocabulary, text_col="decoded")
            .select("doc_id", "n_tokens", "token_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("same_text")))
