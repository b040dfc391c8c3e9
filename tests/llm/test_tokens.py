import random
from array import array
from collections import defaultdict

import pytest
import tiktoken
from tokenizers import Tokenizer

from spanscope.llm.bpe import SPLIT_PATTERN, read_json_ranks, read_ranks, tokenizer_path
from spanscope.llm.encoding import Encoder, decode, encode
from spanscope.llm.packing import WordTokenizer, cut, pack
from spanscope.llm.token_counts import Transducer, compose, count_tokens, state_map, total

TEXTS = [None, "", " ", "It's 42 o'clock.\n\n  Then 'llama' <|endoftext|> went.", "a" * 3000, "né 漢字 😀\t\x1c", "İ! x"]


def odd_texts(count):
    """Made-up strings of pieces that the split pattern treats in different ways."""
    random.seed(3)
    parts = ["'", "s", "re", "ve", "l", " ", "  ", "\n", "a", "1", "é", "漢", "😀", "?", "　", "The", " of"]
    return ["".join(random.choices(parts, k=random.randint(0, 15))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library(ranks, library):
    encoder = Encoder(ranks)
    for text in odd_texts(3000):
        assert encoder.encode(text) == array("I", library.encode_ordinary(text)).tobytes()


def test_appends_and_edits_equal_a_new_encoding(ranks):
    encoder = Encoder(ranks)
    random.seed(4)
    word = lambda n: "".join(random.choices("thenationaly", k=n)).encode()
    piece = encoder.prefixes(word(400))
    for _ in range(60):
        start = random.randint(0, len(piece.piece))
        stop = min(len(piece.piece), start + random.randint(0, 5))
        piece.replace(start, stop, word(random.randint(0, 5)))
        piece.append(word(random.randint(0, 3)))
        assert piece.tokens() == encoder.prefixes(piece.piece).tokens()
    assert piece.replace(10, 11, b"x") < 300  # far fewer than all prefixes


def test_round_trip_of_a_table(spark, documents, ranks):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    rows = decode(encode(documents(TEXTS), path), path).collect()
    assert [bytes(row.decoded).decode() for row in rows] == [text or "" for text in TEXTS]
    assert decode(encode(documents([]), path), path).count() == 0


def test_counts_equal_the_library(spark, documents):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*TEXTS, *odd_texts(300)]
    # Short chunks, so that words and runs of white space span several.
    rows = count_tokens(documents(texts), path, chunk=7).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)
    }


def test_state_maps_compose_in_any_order():
    transducer = Transducer(read_json_ranks(tokenizer_path("byte_bpe_50k.json"))[0])
    text = "One two  three\n four aaaaaaaaaaaaaaaa five 's"
    a, b, c = (state_map(transducer, part) for part in (text[:9], text[9:27], text[27:]))
    left = compose(transducer, compose(transducer, a, b), c)
    right = compose(transducer, a, compose(transducer, b, c))
    assert total(transducer, left) == total(transducer, right) == transducer.count(text)


def test_cut_uses_fractions_of_the_capacity():
    for tokens in (1, 64, 65, 100, 4095, 4096, 4097, 10_000):
        pieces = cut(tokens, 4096, 64)
        assert sum(length for length, _ in pieces) == tokens
        assert all(slot & (slot - 1) == 0 and slot // 2 < length <= slot for length, slot in pieces)


def test_word_ids_are_those_of_the_library(monkeypatch):
    """Special strings, long words, signs between letters and letters that change their length in lower case."""
    monkeypatch.setattr(WordTokenizer, "LIMIT", 500)
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [text or "" for text in TEXTS] + odd_texts(2000) + ["I'LL x<|endoftext|>y", "\u0149 \u00b5a\u00adb\u00a0c", "xy" * 40000]
    texts += [token.removesuffix("</w>") for token in library.get_vocab()]
    found = WordTokenizer(path).encode(texts)
    wanted = library.encode_batch(texts, add_special_tokens=False)
    assert all(ids == array("I", encoding.ids).tobytes() for ids, encoding in zip(found, wanted, strict=True))


def test_packing_places_each_token_once(spark, documents, work):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*TEXTS, *(" ".join(odd_texts(n)) for n in range(0, 120, 5)), "same text", "same text"]
    rows = pack(documents(texts), path, work, capacity=256, shortest=8).collect()
    sequences, lengths = defaultdict(list), defaultdict(int)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        lengths[row.doc_id] += row.length
    assert dict(lengths) == {
        i: len(library.encode(text or "", add_special_tokens=False).ids) + 1 for i, text in enumerate(texts)
    }
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= sum(lengths.values()) / 256 * 1.1 + 2
    assert pack(documents([]), path, work + "-empty").count() == 0
