from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from changefeed.llm.piece_spans import SpanEncoder, encode_documents
from changefeed.llm.sequence_packing import pack_documents, pack_lengths
from changefeed.llm.token_fertility import COUNTS, judge_documents, keep_fluent
from changefeed.llm.vocabularies import PIECE_VOCABULARY, byte_encoder, byte_vocabulary, vocabulary_file


def test_pieces_equal_the_library_and_spans_tile_the_text(odd_documents):
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary_file(PIECE_VOCABULARY))
    texts = {row["doc_id"]: row["text"] or "" for row in odd_documents.where("doc_id is not null").collect()}
    for row in encode_documents(odd_documents.where("doc_id is not null")).collect():
        text = texts[row["doc_id"]]
        ids, starts, ends = (np.frombuffer(row[name], "<u4").tolist() for name in ("ids", "span_starts", "span_ends"))
        assert ids == library.encode(text, add_bos=True, add_eos=True) and row["decoded"] == library.decode(ids)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(starts, ends, strict=True)) == source


def test_mapped_characters_keep_their_source():
    """The public model with a compiled character map that folds case and widths."""
    model = sentencepiece_model_pb2.ModelProto.FromString(vocabulary_file(PIECE_VOCABULARY))
    mapped = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc_cf")
    model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(mapped.serialized_model_proto()).normalizer_spec)
    text = "  Ｈｅｌｌｏ  ㍿ ﬁne "
    encoder = SpanEncoder(model.SerializeToString())
    ids, starts, ends = next(encoder.encode([text]))
    source, hull = text.encode(), {}
    for i, a, b in zip(ids.tolist(), starts.tolist(), ends.tolist(), strict=True):
        hull[encoder.processor.id_to_piece(i)] = source[a:b].decode()
    assert encoder.processor.decode(ids.tolist()) == "hello 株式会社 fine"
    assert "".join(hull.values()).replace(" ", "").startswith("Ｈｅｌｌｏ")


def test_byte_ids_equal_the_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, chance = byte_encoder(byte_vocabulary()), random.Random(4)
    alphabet = [*"abz ABZ  019 .,!?'-_#  \n\t\r", "'s", "'ll ", "é", "ß", "漢字", "кот", "مرحبا", "🙂", "\u00a0", "\u3000", "\u2028", "\x00", "e\u0301", "<|", "|>", "<|endoftext|>", "endoftext"]
    texts = ["".join(chance.choices(alphabet, k=chance.randint(0, 60))) for _ in range(3000)]
    texts += [f"a{space * 1_000_000}b <|endoftext|>" for space in (" ", "\n", "\u00a0")]
    for text in texts:
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_very_long_white_space_is_measured(make_documents):
    documents = make_documents([(i, f"one two{space * 1_000_000}three") for i, space in enumerate((" ", "\u00a0", "\u3000"))])
    assert [row["n_words"] for row in judge_documents(documents).orderBy("doc_id").collect()] == [3, 2, 2]
    assert {row["doc_id"] for row in pack_documents(documents).collect()} == {0, 1, 2}


def test_packing_places_every_token_once(make_documents, prose):
    texts = {i: prose(i, 30 * i) for i in range(60)} | {100: None, 101: "", 102: prose(5, 5000)}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in texts.items()}
    rows = pack_documents(make_documents(texts.items())).collect()
    sequences, pieces = {}, Counter()
    for row in rows:
        own = np.array(ids[row["doc_id"]][row["start"] : row["start"] + row["length"]], dtype="<u4")
        assert len(own) == row["length"] and zlib.crc32(own) == row["ids_crc32"]
        assert row["piece"] == 0 or row["length"] == 2048
        pieces[row["doc_id"]] += len(own)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert pieces == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False)) and places[0][0] == 0 and sum(places[-1]) <= 2048
    assert len(sequences) == -(-sum(map(len, ids.values())) // 2048)
    assert pack_documents(make_documents([])).count() == 0


def test_search_beats_best_fit():
    """Best fit puts 5 and 4 together and needs three sequences; 5+3+2 and 4+3+3 fill two."""
    counts = {5: 1, 4: 1, 3: 3, 2: 1}
    fillings = pack_lengths(counts, 10)
    assert sum(filling.times for filling in fillings) == 2
    assert Counter(x for filling in fillings for x in filling.lengths * filling.times) == counts


def test_packing_needs_the_fewest_sequences():
    """The fewest follow from the tokens, and for the 40 lengths from the prices of the linear program."""
    mixed = {250 + n * 137 % 550: 1000 + n * 919 % 4000 for n in range(40)}
    for counts, fewest in (({600: 18000, 548: 9000, 300: 9000}, 9000), (mixed, 34640), ({length: 100 for length in range(200, 701)}, 11009)):
        packing, placed = pack_lengths(counts, 2048), Counter()
        for filling in packing:
            assert sum(filling.lengths) <= 2048
            placed.update({length: filling.times * filling.lengths.count(length) for length in set(filling.lengths)})
        assert placed == counts
        assert sum(filling.times for filling in packing) == fewest


def _counts(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {at for i, window in enumerate(windows) if times[window] > 1 for at in range(i, i + 8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_quality_counts_equal_brute_force(odd_documents, make_documents, prose):
    texts = ["a\nb\n a\na\n\n\n", "# x | y\r\n# x | y\r\n", f"{prose(1, 30)} {prose(2, 9)} {prose(1, 30)}", "same\n" * 40, "\nx\n", "x\n"]
    documents = odd_documents.where("doc_id is not null").union(make_documents((1000 + i, text) for i, text in enumerate(texts)))
    text = {row["doc_id"]: row["text"] or "" for row in documents.collect()}
    for row in judge_documents(documents).collect():
        assert [row[name] for name in COUNTS] == _counts(text[row["doc_id"]]), row["doc_id"]
        assert not (row["base_failed"] and row["kept"])


def test_text_that_does_not_fit_its_language_is_rejected(make_documents, prose):
    rows = [(i, prose(i, 200)) for i in range(60)] + [(60, " ".join("qxzj7kvw" for _ in range(9)) + " " + prose(3, 200, ("qx", "zj7", "k#v", "w%")))]
    assert sorted(row["doc_id"] for row in keep_fluent(make_documents(rows)).collect()) == list(range(60))
    assert keep_fluent(make_documents([])).count() == 0


def test_copies_of_one_text_do_not_set_the_band(make_documents, prose):
    """Made-up texts whose words differ in length; 300 rows repeat the first text."""
    syllables = ("ka", "lo", "mi", "ter", "sun", "ba", "ri", "no", "the", "ing", "and", "station")
    texts = [prose(i, 200, syllables[i % 9 : i % 9 + 4]) for i in range(60)]
    copies = [(100 + i, texts[0]) for i in range(300)]
    alone, among_copies = ({row["doc_id"] for row in keep_fluent(make_documents(rows)).collect()} for rows in (enumerate(texts), [*enumerate(texts), *copies]))
    assert len(alone) > 50 and among_copies == alone | {i for i, _ in copies}
