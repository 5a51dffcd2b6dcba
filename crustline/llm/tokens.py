"""Token counts under a unigram vocabulary, with word prefixes computed once.

The best segmentation of a word maximises the sum of its pieces' log
probabilities.  The best score and token count up to a position depend on the
prefix before it alone.  So the distinct words are taken as a trie: in sorted
order, one after the other, each continues from the longest prefix it shares
with the word before, whose scores are on the path already, and leaves its
token count at its end.  Each node of the trie is computed once, and memory
holds one path.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustline.llm.words import text_blocks, worker_memo

WORD_START = "▁"


def zipf_vocabulary(model_file: str) -> dict[str, float]:
    """Log probabilities of the ordinary pieces of a SentencePiece model.

    A BPE model states no probabilities but the rank of each piece; by Zipf's
    law a piece of rank r has a probability in proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    skipped = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in skipped)]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ids, 1)}


def trie_counts(words: list[str], vocabulary: dict[str, float]) -> dict[str, int]:
    """Tokens in the best segmentation of each word; ties go to fewer tokens.

    A character outside the vocabulary takes one token per UTF-8 byte, each
    as likely as the rarest piece.
    """
    longest = max(map(len, vocabulary), default=0)
    rarest = min(vocabulary.values(), default=-1.0)
    get, counts, before = vocabulary.get, {}, ""
    path = [(0.0, 0)]  # best score and minus the number of tokens after each character
    for word in sorted(words):
        shared, most = 0, min(len(word), len(before))
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del path[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            n = len(word[end - 1].encode())
            score, tokens = path[end - 1]
            best = (score + n * rarest, tokens - n)
            for start in range(max(0, end - longest), end):
                value = get(word[start:end])
                if value is not None:
                    score, tokens = path[start]
                    if (score + value, tokens - 1) > best:
                        best = (score + value, tokens - 1)
            path.append(best)
        counts[word] = -path[-1][1]
        before = word
    return counts


def count_tokens(documents: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row.

    Words are separated by ASCII white space and begin with a word-start mark,
    which the vocabulary's pieces carry.  Null and empty texts count 0.
    Repeated rows stay repeated; other columns are ignored.
    """
    key = hashlib.sha256(pickle.dumps(vocabulary)).hexdigest()

    def of_words(words: list[bytes]) -> Iterator[int]:
        marked = [WORD_START + w.decode(errors="replace") for w in words]
        return map(trie_counts(marked, vocabulary).__getitem__, marked)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = worker_memo(key, of_words)
        for rows, texts in text_blocks(batches):
            words = [t.split() for t in texts]
            memo.learn(words)
            totals = [sum(map(memo.__getitem__, own)) for own in words]
            columns = [rows.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array(totals, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
