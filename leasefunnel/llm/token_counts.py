"""Count a unigram tokenizer's tokens without tokenizing any word twice.

Distinct words form a trie, and the score of the best segmentation of a prefix
is the same for all words below it.  Sorted words visit the trie in depth-first
order: each word keeps the scores of the prefix it shares with the last one and
only extends them.  The token count at each word's end is stored and added up
per document.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD_START = "▁"
KNOWN_WORDS = 500_000  # words whose counts a task remembers; it starts afresh beyond, which changes no count


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log probability of each piece of a SentencePiece vocabulary.

    The vocabulary lists pieces from the most to the least useful and has no probabilities, so they are taken from
    the rank by Zipf's law.  Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - norm for rank, piece in enumerate(pieces, 1)}


def vocabulary_trie(scores: dict[str, float]) -> dict:
    """The vocabulary as nested dicts by character; the score of a piece stands at its end under the key ''."""
    root: dict = {}
    for piece, score in scores.items():
        node = root
        for char in piece:
            node = node.setdefault(char, {})
        node[""] = score
    return root


def terminal_counts(words: Iterable[str], trie: dict, byte_score: float) -> dict[str, int]:
    """Tokens of the best segmentation of each word; the fewest among equally good ones.

    A character costs at worst one token per UTF-8 byte, each with ``byte_score``.
    """
    # By length of prefix: its best score, that segmentation's tokens, and the pieces begun but not ended there.
    best, tokens, begun, last, counts = [0.0], [0], [[]], "", {}
    for word in sorted(words):
        shared = len(os.path.commonprefix((word, last)))
        del best[shared + 1 :], tokens[shared + 1 :], begun[shared + 1 :]
        for end in range(shared, len(word)):
            char = word[end]
            n_bytes = len(char.encode())
            top, fewest, still = best[end] + n_bytes * byte_score, tokens[end] + n_bytes, []
            for start, node in (*begun[end], (end, trie)):
                node = node.get(char)
                if node is not None:
                    still.append((start, node))
                    if "" in node:
                        score, n = best[start] + node[""], tokens[start] + 1
                        if score > top or score == top and n < fewest:
                            top, fewest = score, n
            best.append(top)
            tokens.append(fewest)
            begun.append(still)
        counts[word], last = tokens[-1], word
    return counts


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Words and tokens of every row of ``docs`` (``doc_id``, ``text`` and any others): ``n_words``, ``n_tokens``.

    Words are separated by white space and start with the vocabulary's mark for a word start.  Texts that are NULL
    or empty count 0.  Texts are read in slices, so memory follows one slice's distinct words; no row is shuffled.
    """
    byte_score = min(scores.values(), default=0.0) - math.log(256)  # less likely than any piece
    trie = docs.sparkSession.sparkContext.broadcast(vocabulary_trie(scores))  # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [(text or "").split() for text in part.column("text").to_pylist()]
                words = set().union(*texts)
                new = [w for w in words if w not in known]
                if len(known) + len(new) > KNOWN_WORDS:
                    known, new = {}, words
                marked = terminal_counts((WORD_START + w for w in new), trie.value, byte_score)
                known.update((w[1:], n) for w, n in marked.items())
                tokens = [sum(map(known.__getitem__, text)) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"]
                )

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every row of the table ``documents``, by the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    scores = unigram_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), scores)
