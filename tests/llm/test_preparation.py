"""Quality rules, fingerprints, coding, packing, preference pairs and web archives, on small made-up rows."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import fingerprints, packing, preference, quality_rules, sentencepiece, warc

TEXTS = ["It's the one, isn't it? <|endoftext|> 12345   end  ", None, "", " ", "\n\n a\r\nb\t\tc ", "▁ a  ▁b 漢字 😀 ͸", "the cat and the dog " * 600,
         "A perfectly plain text of some length that the rules should keep, with all of its words and a few more.", "x" * 5000, "# $ | " * 20]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "clash", 5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None, None)], "doc_id long, text string, words string, n_words int").repartition(3)


def test_quality_counts_match_a_plain_count(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    got = quality_rules.judge(docs).select("doc.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept").collect()
    assert len(got) == docs.count()
    assert all(tuple(r)[1:6] == plain(r.text) for r in got)
    assert {r.text for r in got if r.kept} == {TEXTS[7]}
    assert quality_rules.keep_good(docs).columns == docs.columns and quality_rules.keep_good(docs).count() == 2


def test_length_alone_rejects_no_text(spark):
    counts = spark.sql("""select 5000000L n_words, 25000000L word_chars, 0L n_symbols, 0L n_shouts, 900000L n_stop_words,
                          0L n_dup_lines, 90000L n_lines, 0L n_repeat_words""")
    assert counts.where(quality_rules.verdict()).count() == 1


def test_quality_rules_run_no_python(docs):
    plan = quality_rules.keep_good(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_fingerprints_compare_with_the_next_document(docs):
    rows = sorted(((-(1 << 63) if r.doc_id is None else r.doc_id), r.text or "") for r in docs.collect())
    want = []
    for i, (doc_id, x) in enumerate(rows):
        y = rows[(i + 1) % len(rows)][1]
        edited = x[: len(x) - len(x) // 4] + y[: len(x) // 4]
        want.append((doc_id, len(x), hashlib.sha256(edited.encode()).hexdigest()))
    got = fingerprints.compare_with_edits(docs).collect()
    assert sorted(want) == sorted((-(1 << 63) if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in got)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    again = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert {r.f for r in again} == {r.fingerprint for r in got}


def test_sentencepiece_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("text", sentencepiece.encode(F.col("text"), path).alias("ids"))
    assert coded.where(~sentencepiece.decode(F.col("ids"), path).eqNullSafe(F.col("text"))).count() == 0


def test_best_paths_match_all_splits():
    model = sentencepiece.pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = dict(zip(model.ids.tolist(), model.scores.tolist(), strict=True))
    ids = {model.text[i]: i for i in score}

    def best(word):
        return max([score[ids[word]] for _ in range(word in ids)] + [score[ids[word[:k]]] + best(word[k:]) for k in range(1, len(word)) if word[:k] in ids], default=-np.inf)

    words = [" hello", " training", "sequence", " Straße"]
    for word, found in zip(words, sentencepiece.encode_words(words, model), strict=True):
        assert sum(score[i] for i in found) == best(word.replace(" ", "▁"))


def test_words_without_spaces_advance_together():
    model = sentencepiece.pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = np.random.default_rng(5).integers(0, 60, (2, 1000))
    # Made-up words: of every length up to 1,000, in Latin letters and in characters of which few are pieces.
    words = ["".join(chr(base + c) for c in row[:n]) for base, row in zip((0x41, 0x4E00), letters, strict=True) for n in range(1, 1001, 3)]
    words += ["▁", " ", "a▁b", " 漢字a", "😀"]
    started = time.perf_counter()
    together = sentencepiece.encode_words(words, model)
    assert time.perf_counter() - started < 20
    for i in [*range(0, len(words), 61), *range(len(words) - 5, len(words))]:
        assert together[i] == sentencepiece.encode_words([words[i]], model)[0]
    assert sentencepiece.encode_words([], model) == []


def test_ids_are_the_best_path_over_the_whole_text(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    score = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}

    def best(text):
        sums = [0.0]
        for end in range(1, len(text) + 1):
            sums.append(max(sums[k] + score.get(text[k:end], -np.inf) for k in range(end)))
        return sums[-1]

    texts = ["ñado", "ça va", "a  b", "x     ", "   if", "", " ", "die  Straße ßa ", " " * 40 + "êt"]
    got = {r.text: [model.id_to_piece(i) for i in r.ids] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", sentencepiece.encode(F.col("text"), path).alias("ids")).collect()}
    assert {t: sum(score.get(x, -np.inf) for x in got[t]) for t in texts} == {t: best("▁" + t.replace(" ", "▁")) for t in texts}
    assert got["ñado"][0] == "▁" and got["x     "] == ["▁x", "▁▁▁▁▁"] and got[""] == ["▁"]


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    want = []
    for r in docs.collect():
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        start, to, piece = 0, len(ids) % 64 or 64, 0
        while start < len(ids):
            want.append(str((r.doc_id, piece, start, to - start, zlib.crc32(ids[start:to].tobytes()))))
            start, to, piece = to, to + 64, piece + 1
    got = packing.pack(docs, path, capacity=64).collect()
    assert sorted(want) == sorted(str(tuple(r)[:5]) for r in got)
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(held) <= sum(r.length for r in got) // 64 + 2


def test_two_pieces_fill_a_gap_better_than_one():
    # Greedy filling puts 6 and 3 together and leaves a gap of 1, which 2 + 2 in place of 3 closes.
    plan = packing.fill_plan({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(map(sorted, (lengths for lengths, _ in plan))) == [[2, 2, 6], [3]]


def test_preference_pairs_share_one_prompt(spark):
    ask, yes, no = ("user", "Q?"), ("assistant", "Yes."), ("assistant", None)  # made-up turns
    rows = [(1, [ask, yes, ask, yes], [ask, yes, ask, no]), (2, [ask], [ask]), (3, None, [yes]), (4, [(None, "x"), yes], [ask])]
    turns = "array<struct<role string, text string>>"
    df = spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")
    got = {r.id: r.pair for r in df.select("id", preference.format_pair(F.col("chosen"), F.col("rejected")).alias("pair")).collect()}
    assert got[1].shared_turns == 3 and got[1].prompt.count("Q?") == 2
    assert [got[1].chosen[s.begin : s.end] for s in got[1].chosen_trained] == ["Yes.<|end|>"]
    assert [got[1].rejected[s.begin : s.end] for s in got[1].rejected_trained] == ["<|end|>"]
    assert (got[2].chosen, got[2].rejected) == ("", "") and got[3].prompt == "" and "unknown" in got[4].chosen


def test_web_archives_round_trip(spark, tmp_path):
    long = "".join(f"<p>{i}\r\n\r\nWARC/1.1\r\n</p>" for i in range(3000))
    rows = [(1, "http://a/", "same"), (2, "http://b/\r\nx", "same"), (3, None, long), (4, "u", None), (5, "u", ""), (6, "u", "é"), (3, None, long), (None, "u", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    got = warc.read_archives(spark, f"{tmp_path}/archives").withColumn("page", warc.page_of(F.col("record_id"))).withColumn("of", warc.page_of(F.col("refers_to"))).collect()
    want = [(1, "revisit", 2, None), (2, "response", None, "same"), (4, "revisit", 5, None), (5, "response", None, ""), (6, "response", None, "é"), (None, "response", None, "no id")]
    want += [(3, "response", None, long)] * 2
    assert sorted(map(str, want)) == sorted(str((r.page, r.type, r.of, r.payload and r.payload.decode() if r.payload != b"" else "")) for r in got)
    assert all(r.problem is None and r.payload_digest == warc.digest((dict((x[0], x[2]) for x in rows)[r.page] or "").encode()) for r in got)


def test_missing_segments_are_reported():
    part = {"origin": "<o>", "segment": 2, "total": 5, "headers": "", "block": b"ab"}
    assert warc.reassembled([part], True)[0][-1] == "segments are missing"


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack(none, path).count() == 0 and fingerprints.compare_with_edits(none).count() == 0 and quality_rules.judge(none).count() == 0
