"""Text operators against brute force and on odd rows. All texts here are made up."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blockscope.llm import queries
from blockscope.llm.decontamination import drop_contaminated, find_contaminated
from blockscope.llm.importance_sampling import largest, sample_like_target
from blockscope.llm.line_dedup import drop_boilerplate
from blockscope.llm.lm_scoring import score_fluency
from blockscope.llm.packing import pack_documents
from blockscope.llm.personal_data import find_personal_data
from blockscope.llm.secret_scan import find_secrets, linked_credentials
from blockscope.llm.simhash import keep_one_of_each, near_duplicates
from blockscope.llm.toxicity import ToxicityModel, drop_toxic, fold, lexicon_weight, score_toxicity, toxicity_score

ODD = [None, "", " \n\t ", "x" * 200_000, "9" * 50_000, "a b " * 30_000, "same text", "same text", "😀 é <|endoftext|> \x00 end"]


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)).encode()).hexdigest()


def luhn(digits):
    return sum(sum(divmod(2 * int(c), 10)) if k % 2 else int(c) for k, c in enumerate(reversed(digits))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
]
SECRET = [
    ("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 8),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
]


def expected(kinds, text):
    return digest([(m.start(), k, m.end(), kind) for k, (kind, pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, text, re.ASCII) if fits(m)])


TRICKY = [
    "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 1.1.1.256", "😀 a@b.co +1 (222) 333-4444 4111 1111 1111 1111", "+1-+2 2222222222 4111-1111-1111-1111-",
    "12 4111111111111111 1", "token=token=abcdefgh PassWord : 'abcdefgh' secret=short AKIA" + "B" * 12 + " " + "0f" * 20, None, "",
]


def test_well_formed_spans_match_plain_patterns(spark, docs_of, folder):
    for docs in (docs_of(TRICKY), spark.read.parquet(f"{folder}/documents.parquet")):
        texts = {row.doc_id: row.text or "" for row in docs.collect()}
        for find, kinds in ((find_personal_data, PERSONAL), (find_secrets, SECRET)):
            found = {row.doc_id: row.base_sha256 for row in find(docs).collect()}
            assert found == {key: expected(kinds, text) for key, text in texts.items()}


def test_irregular_personal_data_and_lookalikes(docs_of):
    docs = docs_of(["write to jane.roe (at) example (dot) org", "call 415-555-0132 now", "order 2023-0012-3345", "serial 1234567890123456"])
    assert [row.n_loose for row in find_personal_data(docs).orderBy("doc_id").collect()] == [1, 1, 0, 0]


def test_words_before_a_number_decide_where_its_form_does_not(docs_of):
    # Numbers and addresses are made up for the test.
    personal = [
        "tlf. 22 33 44 55", "call 555 0132 now", "(415) 555-0132", "mobile 07700 900123", "phone: 5550132", "ssn 219-09-9999", "dial 555-0199",
        "text me on 070 123 45 67",
    ]
    other = [
        "Room 12, reference 219-09-9999", "on 2024-01-05 we", "from 1998-2004", "pi is 3.14159265", "sold 1.250.000 cars", "at 52.520008", "version 10.2.30.4000",
        "population 8405837", "the 12.05.2019 issue", "isbn 978-3-16-148410-0", "in 20240105 logs", "order 5550132",
    ]
    found = {row.doc_id: row.n_loose for row in find_personal_data(docs_of(personal + other)).collect()}
    assert [text for key, text in enumerate(personal + other) if found[key] != (key < len(personal))] == []


def test_weak_secrets_count_only_together(docs_of):
    parts = ["host=db.example.com", "user=bob", "pwd=abcd"]
    texts = [" ".join(parts), *parts, " ".join(parts[:2]), (" " * 500).join(parts)]
    rows = find_secrets(docs_of(texts)).orderBy("doc_id").collect()
    assert [row.n_linked for row in rows] == [3, 0, 0, 0, 0, 0]
    assert rows[0].spans == "linked_endpoint:5:19,linked_identifier:25:28,linked_secret:33:37"


def test_credentials_within_one_address_are_linked(docs_of):
    # Addresses and passwords are made up for the test.
    texts = [
        "jdbc:sqlserver://db:1433;user=sa;password=pw12", "https://h/x?user=bob&password=pw12", "https://h/x?password=pw12&page=1&user=bob",
        "host=db.example.com user=bob pwd=a&b=c12", "user=bob token=https://h/x",
    ]
    rows = find_secrets(docs_of(texts)).orderBy("doc_id").collect()
    found = [{kind: text[int(start) : int(end)] for kind, start, end in (span.split(":") for span in row.spans.split(",") if span)} for row, text in zip(rows, texts)]
    assert [(own.get("linked_secret"), own.get("linked_identifier")) for own in found] == [("pw12", "sa"), ("pw12", "bob"), ("pw12", "bob"), ("a&b=c12", "bob"), (None, None)]
    assert [own.get("linked_endpoint") for own in found[:3]] == [texts[0][5:], *texts[1:3]]


def test_user_and_password_of_an_address_and_key_pairs_are_linked(docs_of):
    # Addresses, keys and passwords are made up for the test.
    key_id, key = "AKIA" + "Q7" * 8, "k3Jd/" * 8
    texts = [
        "postgres://bob:pw12secret@db.example.com/app", f"{key_id} {key}", f"aws_access_key_id={key_id}\naws_secret_access_key={key}", key, key_id,
        "host=db.example.com user=bob pwd=" + "Zx9" * 500, "see http://example.com:80/@bob",
    ]
    rows = find_secrets(docs_of(texts)).orderBy("doc_id").collect()
    found = [{kind: text[int(start) : int(end)] for kind, start, end in (span.split(":") for span in row.spans.split(",") if span)} for row, text in zip(rows, texts)]
    linked = [(own.get("linked_identifier"), own.get("linked_secret")) for own in found]
    assert linked == [("bob", "pw12secret"), (key_id, key), (key_id, key), (None, None), (None, None), ("bob", "Zx9" * 500), (None, None)]


def test_secret_scan_takes_time_in_proportion_to_length():
    hard = ["://a:" * 40_000, "pwd=a&b" * 30_000, "&aaa" * 50_000, "AKIA" * 50_000, "user=" * 40_000, "aB3" * 70_000 + ".", "http://" * 30_000]
    for text in hard:
        began = time.perf_counter()
        linked_credentials(text)
        assert time.perf_counter() - began < 2


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs_of):
    random.seed(3)
    base = [random.choice("abcdefghijklmnopqrstuvwxyz") * random.randint(1, 3) for _ in range(300)]
    texts = [" ".join(word if random.random() > rate else "new" for word in base) for rate in [0.0, 0.003, 0.01, 0.3] * 15] + ODD[:3] + ODD[5:]
    prints = [fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, other in enumerate(prints) if (mine ^ other).bit_count() <= 3) for mine in prints]
    rows = near_duplicates(docs_of(texts)).orderBy("doc_id").collect()
    assert [(row.fingerprint, row.component_id) for row in rows] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    assert {row.doc_id for row in keep_one_of_each(docs_of(texts)).collect()} == set(group)


def test_boilerplate_is_relative_to_the_site(docs_of):
    pages = [f"Menu\nstory {k}" for k in range(5)] + ["copy\nof one page"] * 5 + [None, ""]
    rows = drop_boilerplate(docs_of(pages), "source", max_share=0.3).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [f"story {k}" for k in range(5)] + pages[5:]
    few = drop_boilerplate(docs_of(["Menu\na", "Menu\nb"], source=None), "source")
    assert {row.text for row in few.collect()} == {"Menu\na", "Menu\nb"}


def cut_by_hand(rows):
    """Texts after the removal of boilerplate, counted line by line."""
    split = {(source, text): {line.strip(" ") for line in text.split("\n")} - {""} for source, text in rows if text is not None}
    size = Counter(source for (source, _), lines in split.items() if lines)
    on_site = Counter((source, line) for (source, _), lines in split.items() for line in lines)
    carriers = defaultdict(set)
    for (_, text), lines in split.items():
        for line in lines:
            carriers[line].add(text)

    def goes(source, text, line):
        words, pages = len(line.split()), on_site[source, line]
        if words >= 20:
            return len(carriers[line]) >= 3 and text != kept_on[line]
        return pages >= 3 and pages * words**2 > 0.2 * size[source]

    cut = []
    kept_on = {line: min(texts, key=lambda text: int(np.int64(np.uint64(xxhash.xxh64_intdigest(text, 42))))) for line, texts in carriers.items()}
    for source, text in rows:
        cut.append(text if text is None else "\n".join(line for line in text.split("\n") if not line.strip(" ") or not goes(source, text, line.strip(" "))))
    return cut


def test_boilerplate_depends_on_length_and_passages_stay_once(spark):
    random.seed(5)
    passages = [" ".join(f"w{random.randrange(9999)}" for _ in range(60)) for _ in range(3)]
    rows = []
    for k in range(600):
        own = [f"page {k} tells its own story", "And." if k % 9 == 0 else "", " All rights are reserved by us " if k % 9 == 1 else "", passages[k // 100] if k % 100 < 3 - (k > 200) and k < 300 else ""]
        rows.append((None if k % 50 == 7 else f"s{k % 3 // 2}", "\n".join(own)))
    rows += rows[:20] + [("s0", None), ("s0", ""), ("s1", "\n \n")]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, source string, text string").withColumn("_boilerplate", F.lit("x"))
    found = drop_boilerplate(docs, "source").orderBy("doc_id").collect()
    assert [row.text for row in found] == cut_by_hand(rows)
    whole = "\n".join({row.text: "" for row in found if row.text})
    assert [whole.count(passage) for passage in passages] == [1, 1, 2] and "And." in whole
    assert whole.count("All rights") < 3


def test_reparameterised_questions_need_consistent_slots(spark, docs_of):
    question = "Anna has 3 red apples and buys 3 more apples at the old market. How many apples does Anna have after that?"
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    part = question.replace("old market", "shop").replace("after that", "now")
    texts = ["x y z " + question + " and so on", part.replace("3", "5").replace("Anna", "Maria"), part.replace("3", "5", 1), "other words " * 40, None, "", question.replace("3", "5", 1)]
    rows = find_contaminated(docs_of(texts), benchmark).orderBy("doc_id").collect()
    # One changed "3" of two is no proof of a leak in a partial copy, but a copy of all plain words is one.
    assert [(row.doc_id, row.item_id, row.changed) for row in rows] == [(0, 7, False), (1, 7, True), (6, 7, True)]
    assert {row.doc_id for row in drop_contaminated(docs_of(texts), benchmark).collect()} == {2, 3, 4, 5}


def test_values_may_change_their_number_of_words(spark, docs_of):
    question = "Mary Ann pours 1,050 ml of juice into glasses that hold 1.5 cups each. How many glasses does Mary Ann fill before the jug is empty?"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [
        question.replace("1,050", "70").replace("Mary Ann", "Bob"),
        question.replace("1,050", "2,070"),
        question.upper(),
        question.lower(),
        question.replace("of juice", "of very fresh juice").replace("before the", "just before the big"),
        "Mary Ann reads 1,050 pages. " * 20,
        "The jug is empty. How many glasses of juice does Bob hold? Each cup is full of 70 ml.",
    ]
    padded = [f"Some words before it, then: {text} And words that follow." for text in texts]
    assert sorted(row.doc_id for row in find_contaminated(docs_of(padded), benchmark).collect()) == [0, 1, 2, 3, 4]


def test_long_runs_of_names_and_numbers_are_read_whole(spark, docs_of):
    question = "how many red apples remain in the basket"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = ["Ann Bob " * 20_000 + question, "1,2." * 20_000 + "3 " + question, "Ann Bob " * 20_000]
    assert sorted(row.doc_id for row in find_contaminated(docs_of(texts), benchmark).collect()) == [0, 1]
    assert [row.doc_id for row in drop_contaminated(docs_of(texts), benchmark).collect()] == [2]


def test_short_and_dense_questions_are_found_at_every_word(spark, docs_of):
    questions = ["how many red apples remain", "Tom has 3 apples. Anna has 5", "Tom has 3 4 6 7 apples, Anna Bob Carl Dora eat"]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = ["so " * before + question + " and on" for question in questions for before in range(5)] + ["Tom was 3 4 6 7 years, Anna Bob Carl Dora ran"]
    rows = find_contaminated(docs_of(texts), benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in rows) == [(k, k // 5) for k in range(15)]


def test_sequences_hold_all_token_ids(docs_of):
    random.seed(5)
    odd = ["".join(random.choices([" ", "\n", "\xa0", "a", "é", "7", "'s", "!", "😀"], k=40)) for _ in range(200)]
    marks = ["end <|endoftext|> start", "<|endoftext|>", "a  <|endoftext|>\n\n b<|endoftext|><|endoftext|>", "<|endoftext |> <|ENDOFTEXT|>"]
    texts = ODD + odd + marks + ["".join(random.choices([*marks, " ", "\n", "word"], k=9)) for _ in range(50)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs_of(texts)).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for key, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted(pieces[key], key=lambda row: row.piece)
        assert sum(row.length for row in own) == len(ids) and all(row.length == 2048 for row in own[1:])
        assert all(row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes()) for row in own)
    for placed in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(placed))]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 2048
    total = sum(length for placed in sequences.values() for _, length in placed)
    assert len(sequences) <= -(-total // 2048) + 1


@pytest.mark.parametrize("common", [0, 2, 250_000])
def test_fluency_matches_counting_by_hand(docs_of, common):
    texts = ["a b a c", "A b d", "b b b", "d c a c", "e d c", None, ""]
    split = [(text or "").lower().split() for text in texts]
    words = Counter(word for own in split for word in own)
    pairs = [Counter(zip(["<s>", *own], own)) for own in split]
    rows = {row.doc_id: row for row in score_fluency(docs_of(texts), common).collect()}
    for key, own in enumerate(pairs):
        total = 0.0
        for (first, second), n in own.items():
            others = sum(pair[first, second] for pair in pairs) - n
            context = len(texts) if first == "<s>" else words[first]
            total += n * np.log10(others / context if others else 0.4 * words[second] / words.total())
        assert rows[key].words == len(split[key])
        assert rows[key].score == (pytest.approx(total / len(split[key])) if split[key] else None)


def test_toxicity_on_held_out_labels(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    right = sum(row.predicted == row.toxic for row in scored)
    assert right / len(scored) > 0.9


def test_toxicity_folds_disguises_and_respects_exceptions(docs_of):
    model = ToxicityModel({"idiot": 5.0}, frozenset({"idiot proof"}), -3.0, 1.0, 1.0)
    texts = ["you idiot", "you 1d10t", "you іdіоt", "an idiot proof lock", "unidiotic", None, ""]
    scores = [row.score for row in docs_of(texts).select("doc_id", toxicity_score(F.col("text"), model).alias("score")).orderBy("doc_id").collect()]
    assert all(score > 0.5 for score in scores[:3]) and len(set(scores[3:])) == 1 and scores[3] < 0.5


def test_toxicity_sees_through_written_disguises():
    disguised = ["ｉｄｉｏｔ", "𝐈𝐝𝐢𝐨𝐭", "ïdíöt", "id!ot", "i\u200bdi\u00adot", "ID10T"]
    assert {fold(text) for text in disguised} == {"idiot"}
    assert fold("Stop! A$ b@d") == "stop! a$ bad"


def weight_by_hand(text, stems, exceptions):
    """Heaviest stem of each word outside exception phrases, word by word."""
    words = [(m.start(), m[0]) for m in re.finditer(r"[^\W\d_]+", text)]
    spared = {start for start, _ in words for phrase in exceptions for at in range(max(0, start - len(phrase) + 1), start + 1)
              if re.match(rf"(?<![^\W\d_]){phrase}(?![^\W\d_])", text[at:]) and (at == 0 or not text[at - 1].isalpha())}
    return sum(max((weight for stem, weight in stems.items() if word.startswith(stem)), default=0) for start, word in words if start not in spared)


def test_lexicon_weight_matches_a_reading_word_by_word(docs_of):
    random.seed(7)
    stems, exceptions = {"abc": 1.0, "abcd": 2.0, "bad": 4.0}, frozenset({"bad abc", "abc bad", "bad cat"})
    texts = [random.choice(["", " ", ", "]).join(random.choice(["abc", "abcd", "abcde", "bad", "cat", "badly", "x"]) + random.choice([" ", " ", ". "]) for _ in range(k)) for k in range(80)]
    texts.append("bad cat abcd " * 60_000)
    rows = docs_of(texts).select("doc_id", lexicon_weight(F.col("text"), stems, exceptions).alias("weight")).orderBy("doc_id").collect()
    assert [row.weight for row in rows[:-1]] == [weight_by_hand(text, stems, exceptions) for text in texts[:-1]]
    assert rows[-1].weight == 120_000


def test_sample_prefers_documents_like_the_target(spark, docs_of):
    docs = docs_of(["good clean words here"] * 50 + ["bad junk noise spam"] * 50 + [None, ""])
    drawn = sample_like_target(docs, docs.where("doc_id < 25").select("doc_id"), 0.5).collect()
    assert len(drawn) == 51 and sum(row.doc_id < 50 for row in drawn) >= 45
    values = spark.range(5000).select("id", (F.xxhash64("id") % 97).cast("double").alias("value"))
    top = {row.id for row in largest(values, "value", 777, "id").collect()}
    assert top == {row.id for row in values.orderBy(F.desc("value"), "id").limit(777).collect()}
    spread = spark.range(60_000).select("id", F.col("id").cast("double").alias("value"))
    for count in (0, 50_000, 70_000):
        kept = largest(spread, "value", count, "id").agg(F.count("*"), F.min("id")).first()
        assert tuple(kept) == ((0, None) if not count else (min(count, 60_000), max(60_000 - count, 0)))


def test_odd_and_empty_tables(spark, docs_of):
    labels = spark.createDataFrame([(0, 1, 1), (1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(None, None)], "item_id long, text string")
    clashing = [F.lit("x").alias(name) for name in ("score", "page", "site", "text_key", "print", "pair")]
    for texts in (ODD, []):
        docs = docs_of(texts).select("*", *clashing).withColumn("doc_id", F.when(F.col("doc_id") != 4, F.col("doc_id")))
        for rows in (find_secrets(docs), find_personal_data(docs), near_duplicates(docs), score_toxicity(docs, labels), score_fluency(docs)):
            assert rows.count() == len(texts)
        for rows in (drop_boilerplate(docs, "source"), drop_toxic(docs, labels.limit(0)), drop_contaminated(docs, benchmark)):
            assert rows.columns == docs.columns and rows.count() == len(texts)
        assert pack_documents(docs).select("doc_id").distinct().count() == len(texts)
        assert sample_like_target(docs, labels, 1.0).count() == max(len(texts) - 1, 0)
