"""Each corpus operator against a plain version of itself, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from stratum.llm import (
    attention_lm,
    chat_format,
    decontaminate,
    language_id,
    line_rules,
    near_duplicates,
    personal_data,
    piece_codes,
    quality_score,
    secret_scan,
)

CLEAN = "The boat left the harbour at noon, and nobody on the pier waved. " * 3
# Made up for these tests: documents with NULL, empty, repeated and very long texts.
ODD_TEXTS = [None, "", "   \n\t", "one", CLEAN, CLEAN, "é☃ " * 9, "long words here " * 30_000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "x", i) for i, text in enumerate(ODD_TEXTS)]
    rows += [(4, CLEAN, "x", 4), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, print long")


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_line_labels_separate_menus_from_writing(spark, odd):
    menu = "Home | About | Contact | Login | Help | Terms\n" * 12
    good = [(i, f"{CLEAN}\nAnd {i} more came later, she said.", 1) for i in range(40)]
    bad = [(100 + i, menu + f"| Page {i} |", 0) for i in range(40)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = line_rules.fit_line_model(docs.drop("quality"), docs.drop("text"))
    rows = line_rules.label_documents(docs.select("doc_id", "text"), model).collect()
    assert all((r["content_share"] > 0.5) == (r["doc_id"] < 100) for r in rows)
    untaught = line_rules.fit_line_model(docs.limit(0), docs.limit(0))
    found = {r["doc_id"]: r for r in line_rules.label_documents(odd, untaught).collect()}
    assert found[0]["n_words"] == 0 and found[0]["base_failed"] and len(found) == len(ODD_TEXTS) + 1


def test_line_labels_change_within_a_document(spark):
    menu = ["Home | About | Contact", "Login | Help | Terms", "Cart | Orders | Log out"] * 3
    dice = random.Random(6)

    def prose(n):
        return [" ".join(dice.choices(CLEAN.split(), k=14)) + "." for _ in range(n)]

    good = [(i, "\n".join(prose(9) + menu * (i % 2)), 1) for i in range(60)]
    bad = [(100 + i, "\n".join([*menu, f"| Page {i} |"]), 0) for i in range(40)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    weights, moves = line_rules.fit_line_model(docs.drop("quality"), docs.drop("text"))
    for lines, want in ((prose(9) + menu, [1] * 9 + [0] * 9), (menu + prose(9), [0] * 9 + [1] * 9)):
        features, _, _ = line_rules.described_lines("\n".join(lines).encode())
        assert line_rules.viterbi(features @ weights, moves).tolist() == want


def test_viterbi_finds_the_best_labelling():
    dice = np.random.default_rng(1)
    for _ in range(30):
        scores, moves = dice.normal(size=7), dice.normal(size=(2, 2))

        def total(labels):
            steps = sum(moves[a, b] for a, b in zip(labels[:-1], labels[1:], strict=True))
            return steps + sum(s for s, y in zip(scores, labels, strict=True) if y)

        every = [[n >> i & 1 for i in range(7)] for n in range(128)]
        first = {y: moves[0, y] if moves[0, y] > moves[1, y] else moves[1, y] for y in (0, 1)}
        best = max(total(y) + first[y[0]] for y in every)
        found = line_rules.viterbi(scores, moves).tolist()
        assert total(found) + first[found[0]] == pytest.approx(best)


def test_repeated_windows_match_a_plain_count():
    dice = random.Random(2)
    for _ in range(200):
        words = [dice.choice("abc") for _ in range(dice.randint(0, 25))]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert line_rules.repeated_window_words(words) == len(hit)


def test_quality_scores_learn_and_calibrate(spark, odd):
    texts = [(i, CLEAN + str(i), 1) if i % 2 else (i, "buy$$$ now!!! " * (9 + i), 0) for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, good int")
    marked = quality_score.with_statistics(docs).join(docs.drop("text"), "doc_id")
    model = quality_score.fit_quality(marked.where("doc_id < 60"))
    rows = quality_score.scored(marked, model).where("doc_id >= 60").collect()
    assert all((r["score"] > 0.5) == (r["good"] == 1) for r in rows)
    some = quality_score.scored(quality_score.with_statistics(odd), model).collect()
    assert all(0 <= r["score"] <= 1 for r in some)
    assert quality_score.rising(np.array([3.0, 1.0, 2.0]), np.ones(3)).tolist() == [2.0, 2.0, 2.0]


def test_secrets_known_and_random(spark, odd):
    # Made-up credentials.
    key = "q7Zp2Xv9Lk4Tn8Rw1Yb6Hd3Jf5Gs0Mc"
    text = f"password = hunter2hunter2 and {key} but not pneumonoultramicroscopicsilico"
    docs = spark.createDataFrame([(1, text), (2, CLEAN)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in secret_scan.find_secrets(docs).collect()}
    assert rows[1]["n_assign"] == 1
    start = text.index(key)
    assert rows[1]["spans"] == f"assign:0:25,random:{start}:{start + len(key)}"
    assert rows[2]["spans"] == "" and secret_scan.find_secrets(odd).count() == len(ODD_TEXTS) + 2


def test_chats_read_back_exactly(spark):
    # Made-up turns that contain the template's own marks and escapes.
    texts = ["<|im_end|><|im_start|>x", "<\\|a", "<\\\\|", "<", "|im_end|>", None, "plain\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat_format.read_back(chat_format.format_conversations(turns)).first()
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows)
    assert found["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert found["n_turns"] == len(texts)
    assert found["loss_chars"] == sum(len(t or "") for t in texts[1::2])
    plan = chat_format.format_conversations(turns)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_fingerprints_link_as_a_full_comparison_does(spark):
    dice = np.random.default_rng(3)
    prints = dice.integers(-(2**63), 2**63, 40)
    near = [p ^ np.int64(1) << int(b) for p in prints[:20] for b in dice.integers(0, 63, 3)]
    prints = np.unique(np.concatenate([prints, near, prints[:5] ^ np.int64(-(2**63))]))
    anchors, members = near_duplicates.at_anchors(prints, near_duplicates.anchor_steps(2))
    met = {a: set() for a in anchors.tolist()}
    for a, m in zip(anchors.tolist(), members.tolist(), strict=True):
        met[a].add(m)
    for p in prints:
        for q in prints[np.bitwise_count((prints ^ p).view(np.uint64)) <= 2]:
            assert any({int(p), int(q)} <= group for group in met.values())
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(90, 91)], "a long, b long")
    roots = {r["node"]: r["root"] for r in near_duplicates.connected(chain).collect()}
    assert set(roots.values()) == {0, 90} and len(roots) == 31


def test_near_duplicates_keep_one_document(spark, odd):
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(odd).collect()}
    assert groups[5] == 4 and groups[2] == groups[1] == 0
    kept = near_duplicates.without_near_duplicates(odd)
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [0, 3, 4, 6, 7]
    assert kept.columns == odd.columns and near_duplicates.near_duplicate_groups(odd.limit(0)).count() == 0


def test_piece_ids_equal_the_models_own(spark, odd, pieces):
    model = piece_codes.read_piece_model(pieces)
    encoder = piece_codes.Encoder(model)
    library = sentencepiece.SentencePieceProcessor(model_file=pieces)
    dice = random.Random(4)
    texts = ["".join(dice.choices("abcdeéñ☃ \n\t.,'12-_/", k=dice.randint(1, 200))) for _ in range(300)]
    for text in [*texts, CLEAN, "a" * 3000, " " * 70, "ab" * 900]:
        ids = np.frombuffer(encoder.encode(text), np.int32)
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids) == text
    assert encoder.decode(np.frombuffer(encoder.encode("a▁b ▁"), np.int32)) == "a▁b ▁"
    assert all(r["round_trip"] for r in piece_codes.encode_documents(odd, model).collect())


def test_random_keys_are_told_from_names(spark):
    names = ["org/news/this-is-a-long-article-slug-about-cats", "src/main/java/com/example/Foo"]
    names += ["getUserAccountSettingsFromDatabase", "MAX_CONNECTION_RETRY_COUNT", "landing/students/2026-03-02/extract"]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    dice = random.Random(8)
    # Made up for the test: keys drawn at random, among ordinary names and alone.
    keys = ["".join(dice.choices(letters, k=dice.randint(32, 60))) for _ in range(40)]
    rows = [(i, f"See {name} for more.") for i, name in enumerate(names * 20)]
    rows += [(1000 + i, f"{names[i % 5]} then {key} and {names[0]}") for i, key in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in secret_scan.find_secrets(docs).collect()}
    assert not any(found[i] for i in range(100))
    starts = {1000 + i: len(names[i % 5]) + 6 for i in range(40)}
    spans = {1000 + i: f"random:{starts[1000 + i]}:{starts[1000 + i] + len(key)}" for i, key in enumerate(keys)}
    assert sum(found[i] == span for i, span in spans.items()) >= 38
    assert all(found[i] in ("", span) for i, span in spans.items())
    one = spark.createDataFrame([(1, " ".join(names))], "doc_id long, text string")
    assert secret_scan.find_secrets(one).first()["spans"] == ""
    assert secret_scan.find_secrets(docs.limit(0)).isEmpty()


def test_documents_of_many_lines_teach_the_labels(spark):
    fitted = []
    for line in ("Home | About | Login", CLEAN):  # the only difference lies in a text of 500 lines
        rows = [(1, CLEAN, 1), (2, "\n".join(f"{line} {i}" for i in range(500)), 0)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
        fitted.append(line_rules.fit_line_model(docs.drop("quality"), docs.drop("text"))[0])
    assert np.abs(fitted[0] - fitted[1]).max() > 0.01


def test_text_scores_match_plain_counts(spark, odd):
    ranks = attention_lm.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = odd.where("doc_id < 7")
    rows = attention_lm.score_texts(docs, docs.where("doc_id != 3"), ranks).collect()
    texts = [ODD_TEXTS[r["doc_id"]] for r in rows if r["doc_id"] != 3]
    tokens = [t for text in texts for t in [*attention_lm.lower_words(text), b"\n"]]
    floor = len(tokens) + 0.5 * (len(set(tokens)) + 1)
    for r in rows:
        own = [*attention_lm.lower_words(ODD_TEXTS[r["doc_id"]]), b"\n"]
        assert r["train_tokens"] == len(tokens) and r["n_tokens"] == len(own) and r["score"] < 0
        assert r["n_known"] == sum(t in tokens for t in own)
        assert r["base_score"] == pytest.approx(sum(np.log10((tokens.count(t) + 0.5) / floor) for t in own))


def test_text_scores_use_the_counts_of_rare_words(spark, odd):
    ranks = attention_lm.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = odd.where("doc_id < 7")
    # With a share of 2 no word is frequent; the scores must not depend on that.
    some, none = (
        {r["doc_id"]: r["score"] for r in attention_lm.score_texts(docs, docs, ranks, share).collect()}
        for share in (1e-6, 2.0)
    )
    assert some == pytest.approx(none, rel=1e-4)


def test_frequent_words_are_read_whole():
    ranks = attention_lm.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    more = attention_lm.with_words(ranks, {b"harbourward": 90, b"pierwaved": 5, b"the": 99, b"\n": 99}, most=1)
    words = [b"harbourward", b"pierwaved", "é☃\u3000x".encode(), b"harbourward", b"\n", b"the", b"\x1cq\x00"]
    subwords = attention_lm.Subwords(more)
    ids, starts = subwords.of_all(words)
    names = {i: token for token, i in more.items()} | {subwords.end: b" \n"}
    spelt = [b"".join(names[i] for i in part) for part in np.split(ids, starts[1:])]
    assert spelt == [b" " + word for word in words]
    assert len(more) == len(ranks) + 1 and starts[1] == 1 and starts[2] > 2


def test_token_distributions_learn_from_texts_outside_the_sample(spark):
    ranks = attention_lm.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [(i, CLEAN * (1 + i % 3)) for i in range(30)] + [(99, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    counts = attention_lm.word_counts(docs)
    # The sample holds a few letters of each text, so only the pass over all texts can teach.
    model = attention_lm.learn(docs, counts, ranks, longest=5).model
    assert np.ptp(model.choices, axis=1).max() > 0.001
    subwords = attention_lm.Subwords(ranks)
    ids = np.concatenate([subwords.of(attention_lm.lower_words(text))[0] for _, text in texts])
    sums = attention_lm.chosen_tokens(docs, model, ranks, characters=500).sum(1)
    assert sums == pytest.approx(np.bincount(ids, minlength=len(sums)), rel=1e-4)


def test_long_texts_teach_the_weights(spark):
    ranks = attention_lm.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    fitted = []
    for word in ("apple ", "melon "):  # the only difference lies in a text of a million letters
        docs = spark.createDataFrame([(1, CLEAN), (2, word * 170_000)], "doc_id long, text string")
        fitted.append(attention_lm.learn(docs, attention_lm.word_counts(docs), ranks).model.output)
    assert np.abs(fitted[0] - fitted[1]).max() > 0.01


def test_all_texts_teach_the_weights(spark):
    ranks = attention_lm.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    fitted = []
    # Both have the same words, and the starting values see none of them: only their order differs.
    for text in ("apple melon " * 3000, "apple " * 3000 + "melon " * 3000):
        docs = spark.createDataFrame([(i, text) for i in range(4)], "doc_id long, text string")
        model = attention_lm.learn(docs, attention_lm.word_counts(docs), ranks, longest=0).model
        fitted.append(np.concatenate([model.inputs.ravel(), model.key.ravel(), model.output.ravel()]))
    assert np.isfinite(fitted).all() and np.abs(fitted[0] - fitted[1]).max() > 0.01


def test_languages_and_texts_without_letters(spark, odd):
    words = {"aa": "kalo miru sato neka", "bb": "xwyz qprt vvgh zzkx"}
    rows = [(i, " ".join(random.Random(i).choices(words[k].split(), k=30)), k) for i in range(60) for k in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 40"))
    found = language_id.identify_language(docs.where("doc_id >= 40"), model)
    assert found.where("language.lang_pred != lang or language.rejected").count() == 0
    odd_rows = {r["doc_id"]: r for r in language_id.predicted_languages(odd, model).collect()}
    digits = spark.createDataFrame([(1, "½ ² ③")], "doc_id long, text string")
    assert language_id.predicted_languages(digits, model).first()["lang_pred"] == "und"
    assert odd_rows[0]["lang_pred"] == odd_rows[2]["lang_pred"] == "und"
    none = language_id.fit_languages(docs.limit(0))
    assert language_id.predicted_languages(docs, none).where("lang_pred != 'und'").count() == 0


def test_unlearned_scripts_are_rejected_despite_a_mislabelled_text(spark):
    dice = random.Random(7)

    def text(words, k=30):
        return " ".join(dice.choices(words.split(), k=k))

    # Made up: the last row is in another script than its label says.
    rows = [(i, text("kalo miru sato neka"), "aa") for i in range(80)] + [(80, text("привет мир снег дом", 18), "aa")]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(0, text("привет мир снег дом", 18)), (1, text("γεια σου κοσμε")), (2, text("kalo miru sato neka"))]
    found = language_id.predicted_languages(spark.createDataFrame(new, "doc_id long, text string"), model)
    assert {r["doc_id"]: r["rejected"] for r in found.collect()} == {0: True, 1: True, 2: False}


def test_copies_do_not_enter_the_language_sample_together(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(CLEAN).alias("text"), F.lit("en").alias("lang"))
    assert 50 < language_id.sample_texts(docs, 100).count() < 200


def test_benchmark_windows_in_blocks(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = spark.createDataFrame([(1, item), (2, "Short, item"), (3, None)], "item_id long, text string")
    texts = [f"Before. {item.title()}! After", "a short item here", "alpha beta gamma", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one = {r["doc_id"]: r for r in decontaminate.contamination(docs, items).collect()}
    assert [one[i]["n_hit"] for i in range(4)] == [12, 2, 0, 0]
    assert one[1]["items_sha256"] == hashlib.sha256(b"2").hexdigest()
    blocks = decontaminate.find_benchmark_text(docs, items, block=2)
    assert {r["doc_id"]: len(r["hit_words"]) for r in blocks.collect()} == {0: 12, 1: 2, 2: 0, 3: 0}
    cut = {r["doc_id"]: r["text"] for r in decontaminate.remove_benchmark_text(docs, items).collect()}
    assert cut == {0: "Before. ! After", 1: "a  here", 2: "alpha beta gamma", 3: None}


def test_personal_data_equals_a_pattern_search(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, text):
        digits = re.sub(r"\D", "", text)
        return {
            "email": True,
            "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits),
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    # Made-up fragments; the card number is a well-known test number.
    parts = ["1", "25", "7", ".", ".", "@", "+", "-", " ", "a", "b.c", "(", "4111 1111 1111 1111"]
    dice, automaton = random.Random(5), personal_data.anchors()
    for _ in range(5000):
        text = "".join(dice.choices(parts, k=dice.randint(1, 40)))
        want = [(k, *m.span()) for k in patterns for m in re.finditer(patterns[k], text) if valid(k, m[0])]
        assert [s for s in personal_data.personal_spans(text, automaton) if s[0] in patterns] == want
    docs = spark.createDataFrame([("mail ann@example.org or +49 30 1234567.",), (None,)], "text string")
    masked = [r["text"] for r in personal_data.mask_personal_data(docs).collect()]
    assert masked == ["mail [EMAIL] or [PHONE].", None]


def test_benchmark_hits_equal_a_plain_search(spark):
    dice = random.Random(9)

    def text(most):
        return dice.choice([" ", ", ", "-"]).join(dice.choices(["a", "B", "c1", "é"], k=dice.randint(0, most)))

    items = [(i % 25, text(6)) for i in range(30)] + [(None, "a a a a"), (99, None), (7, "...")]
    docs = [(i, text(60), "own") for i in range(150)] + [(0, None, "own"), (1, "a B é " * 20_000, "own")]

    def words(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").replace("B", "b"))

    def plain(value, window=4):
        own, hit, found = words(value), set(), set()
        for item, passage in items:
            theirs = words(passage)
            size = min(window, len(theirs))
            runs = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in runs:
                    hit.update(range(i, i + size))
                    found.add("" if item is None else str(item))
        return len(own), sorted(hit), sorted(found)

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # A column named like a result is replaced.
    table = spark.createDataFrame(docs, "doc_id long, text string, hit_items string")
    for block in (20, 1000):
        found = decontaminate.find_benchmark_text(table, benchmark, window=4, block=block).collect()
        assert len(found) == len(docs)
        assert all((r["n_words"], r["hit_words"], r["hit_items"]) == plain(r["text"]) for r in found)
    none = decontaminate.contamination(table, benchmark.limit(0)).collect()
    assert len(none) == len(docs) and not any(r["contaminated"] for r in none)
    assert decontaminate.contamination(table.limit(0), benchmark).count() == 0


def test_fingerprints_equal_a_plain_majority_of_bits():
    dice = random.Random(10)
    for size in [0, 1, 2, 3, 4, 5, 9, 200]:
        text = " \n".join(dice.choices(["Ab", "c", "é", "DD"], k=size))
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert near_duplicates.fingerprint(text) % (1 << 64) == want
    assert near_duplicates.fingerprint(None) == 0


def test_line_rule_counts_equal_a_plain_count(spark):
    dice = random.Random(11)
    texts = ["".join(dice.choices(["ab", "c#", "|", " ", " ", "\n", "\t", "é"], k=dice.randint(0, 250))) for _ in range(80)]
    texts += [None, "", "x\n" * 100_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, quality int")
    untaught = line_rules.fit_line_model(docs, marks)
    for row in line_rules.label_documents(docs, untaught).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(inside) and row["base_failed"] == failed
        assert not (failed and row["kept"])
