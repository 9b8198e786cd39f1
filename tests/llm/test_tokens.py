import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendlake.llm import jobs
from lendlake.llm.backtracking import BacktrackingEncoder
from lendlake.llm.tokens import DEFAULT_MODEL, Tokenizer, tokenize
from tests.llm.corpora import documents, random_words, text
from tests.support import make_df, load, rows


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def test_backtracking_matches_bpe_merging_with_tied_scores_and_unreachable_pieces():
    rng = random.Random(0)

    def random_word(max_length: int) -> str:
        return "".join(rng.choices("aabbc", k=rng.randint(1, max_length)))

    for _ in range(300):
        encoder = BacktrackingEncoder(
            {random_word(5): -rng.randint(0, 12) for _ in range(40)}
        )
        for sample in ["", *(random_word(30) for _ in range(20))]:
            assert encoder.split(sample) == encoder.merge(sample)


def test_sample_corpus_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_digests(doc_id: int, content: str) -> tuple:
        ids = library.encode(content)
        payloads = (",".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *(sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    expected = [compute_digests(*row[:2]) for row in load(sample_dir, "documents")]
    assert rows(jobs.token_digests(spark, sample_dir)) == rows(expected)


def test_encoding_matches_sentencepiece_on_edge_cases(spark, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(n) for n in range(library.get_piece_size())]
    texts = [None, "", "\0", "<s>a</s><unk><0x41>", "▁a ▁ b▁", "﻿� é 𝔘 👩‍👩‍👧\r\n\t"]
    texts += [f"{' ' * n}x{' ' * n}" for n in range(70)] + [" " * n for n in range(70)]
    texts += [char * n for char in "a=-.0*é" for n in (15, 16, 17, 33, 100)]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(1000)]
    texts += [
        text(random_words(1, 30_000)),
        "".join(random_words(2, 20_000)),
        "ab" * 50_000,
        " " * 20_001,
    ]
    records = [*enumerate(texts), (None, "no id"), (7, "twice"), (7, "twice")]
    encoded = [(doc_id, library.encode(content or "")) for doc_id, content in records]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded]
    assert rows(tokenize(documents(spark, records))) == rows(expected)


def test_decoding_matches_sentencepiece_on_arbitrary_token_ids(
    spark, model_path, library
):
    rng = random.Random(0)
    space_id = library.piece_to_id("▁")
    id_pools = (range(3), range(3, 259), range(131, 250), range(259, 32000), [space_id])
    sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(n % 8)] for n in range(3000)
    ]
    df = make_df(spark, "n int, ids array<int>", enumerate([*sequences, None]))
    decoded = df.select("n", Tokenizer(spark, model_path).decode(F.col("ids")))
    assert rows(decoded) == list(enumerate([*map(library.decode, sequences), None]))


def test_empty_input_returns_no_rows(spark):
    assert rows(tokenize(documents(spark, []))) == []
