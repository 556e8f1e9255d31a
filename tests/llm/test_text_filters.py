"""Quality ledger, exact and near-duplicate groups, and personal data against brute force on invented texts."""

import collections
import hashlib
import random
import re
import time

import pytest

from closebook.llm import exact_dedup, minhash_dedup, personal_data, quality_rules

WORDS = re.compile("[^\x20\x09-\x0d]+")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


ODD = [None, "", " \n\t", "one", "a b c", "x\n\nx\nx", "a b c d a b c d a b c", "é ö 漢字 😀 | # $", prose(1, 4000), prose(2, 60), prose(2, 60), " ".join(["same"] * 300)]


def test_quality_measurements_match_brute_force(docs):
    for r in quality_rules.ledger(docs(ODD)).collect():
        text = ODD[r.doc_id] or ""
        words = WORDS.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered)), text[:40]
        assert (r.n_lines, r.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert bool(r.fail_bits & 1) == (len(words) < 50)


def test_policies_and_ablation_use_the_ledger(docs):
    table = docs(ODD)
    kept = quality_rules.keep_passing(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [8, 9, 10]
    effects = {r.rule: (r.failing, r.only_this_rule) for r in quality_rules.ablation(quality_rules.ledger(table)).collect()}
    assert effects["few_words"][0] == 8 and effects["repeats_itself"][1] == 1


def test_labelled_documents_are_told_apart(spark, data_root):
    """The limits were set on the labels of sf0.01; these are other documents."""
    tables = f"{data_root}/sf0.1"
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    seen = {r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()}
    held_out = spark.read.parquet(f"{tables}/documents.parquet").collect()
    held_out = spark.createDataFrame([(r.doc_id, r.text) for r in held_out if r.doc_id in quality and r.text not in seen], "doc_id long, text string")
    base, full = quality_rules.mask("base"), quality_rules.mask("v1")
    verdicts = collections.Counter((quality[r.doc_id], r.fail_bits & full == 0) for r in quality_rules.ledger(held_out).collect() if not r.fail_bits & base)
    assert verdicts[1, True] > 1000 and verdicts[0, False] > 100
    assert verdicts[1, False] == verdicts[0, True] == 0


def test_exact_groups_match_brute_force(docs):
    texts = [*ODD, "a  b", "ab", "a\tb", "ab   "]
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    rows = exact_dedup.decide(docs(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        key = re.sub("[\x20\x09-\x0d]", "", texts[r.doc_id] or "")
        keep = min(groups[key])[1]
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[key]), keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(key.encode()).hexdigest()
    assert exact_dedup.drop_copies(docs(texts)).count() == len(groups)


def test_one_row_stays_of_each_text_whatever_the_ids(spark):
    rows = [(1, "a b"), (None, "ab"), (None, "only here"), (None, "nor there"), (2, "ab"), (2, "another text"), (3, "twice"), (3, "twice"), (None, "no id"), (None, "no id")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, "a b"), (None, "only here"), (None, "nor there"), (2, "another text"), (3, "twice"), (None, "no id")], key=str
    )


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(f"w{rng.random()}" if rng.random() < share else w for w in text.split())


@pytest.mark.parametrize(("copies", "width", "original"), [(12, 4, True), (130, 4, True), (12, 5, True), (130, 5, False)])
def test_near_groups_match_all_pairs(docs, copies, width, original):
    """With 130 edited copies the posting lists are long and are settled through a pivot, itself edited if the original is not there."""
    base = prose(5, 150)
    texts = [*ODD, *[base] * original, *[edited(base, i, 0.01 + 0.05 * (i % 5) / 5) for i in range(copies)], *[" ".join(base.split()[i:]) for i in range(4, copies // 4)], *[edited(base, i, 0.3) + prose(i, 40) for i in range(5)]]
    sets = []
    for t in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (t or "").encode().lower())
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    rows = minhash_dedup.group(docs(texts), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), find(i)) for i, s in enumerate(sets)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_a_pivot_hands_its_members_to_the_text_it_is_a_copy_of(docs, spark):
    """Lists of one family share a pivot; the list of an unlike text keeps its own."""
    base = prose(5, 150)
    sets = minhash_dedup.sketches(docs([base, *[edited(base, i, 0.01) for i in range(1, 7)], prose(6, 150)]), 4).withColumnRenamed("doc_id", "id")
    stars = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 0), (5, 1), (2, 1), (6, 7), (2, 7)], "id long, pivot long")
    found = sorted(map(tuple, minhash_dedup.handed_on(stars, sets).collect()))
    assert found == [(1, 0, True), (2, 0, True), (2, 7, True), (3, 0, True), (4, 0, True), (5, 0, True), (6, 7, True)]


def test_few_pairs_shuffle_only_the_signatures_that_they_name(docs, spark):
    sets = minhash_dedup.sketches(docs([prose(5, 150), edited(prose(5, 150), 1, 0.01), *[prose(i, 20) for i in range(10, 30)]]), 4).withColumnRenamed("doc_id", "id")
    found = minhash_dedup.colliding(spark.createDataFrame([(1, 0, False), (2, 0, False), (3, 0, True)], "id long, pivot long, long boolean"), sets)
    assert found._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") >= 2
    assert sorted(map(tuple, found.collect())) == [(1, 0, False), (3, 0, True)]


def test_grouping_leaves_no_shuffle_files_of_its_many_jobs(docs, spark):
    def shuffles():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ")
        return set(re.findall(r"shuffle_(\d+)_", blocks))

    base, before = prose(5, 150), shuffles()
    groups = minhash_dedup.group(docs([base, *[edited(base, i, 0.01) for i in range(6)], prose(6, 150)]), 4)
    deadline = time.monotonic() + 20  # executors delete in the background
    while shuffles() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffles() - before
    assert [r.component_id for r in groups.orderBy("doc_id").collect()] == [0] * 7 + [7]


def test_near_copies_go_by_five_words_and_row_by_row(spark):
    base = prose(7, 200).split()
    apart = " ".join("new" if i in (30, 70, 110, 150, 190) else w for i, w in enumerate(base))  # similarity 0.81 by four words, 0.77 by five
    near = " ".join([*base[:-1], "end"])
    rows = [(1, " ".join(base)), (2, apart), (3, near), (3, prose(8, 50)), (None, near + " now"), (None, prose(9, 50)), (4, prose(10, 50)), (4, prose(10, 50))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [rows.index(tuple(r)) for r in minhash_dedup.keep_one(table).collect()]
    assert sorted(kept) == [0, 1, 3, 5, 6]
    assert minhash_dedup.keep_one(table.where("doc_id < 3"), width=4).count() == 1


#: Invented personal data; the card numbers only satisfy the check digit.
PRIVATE = [
    None,
    "write to ann.b@mail.example.com or +1 (555) 555-5657, card 4111 1111 1111 1111.",
    "10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 4111111111111112 é 1.2.3.4",
    "a@b.c+d@e.f @ x@y 😀 p@q.rs",
    "9" * 5000 + " " + "a" * 5000 + " " + "1-" * 3000,
    *[f"phone: +1 555 010 {1000 + i} end" for i in range(8)],
    "phone: 555-0199 and size: 12",
]


def test_personal_data_and_learned_labels(docs, spark):
    table = docs(PRIVATE)
    rows = {r.doc_id: r for r in personal_data.find(table).collect()}
    found = {i: [(s.kind, PRIVATE[i][s.start : s.end]) for s in r.spans] for i, r in rows.items() if PRIVATE[i]}
    assert rows[0].spans == []
    assert found[1] == [("email", "ann.b@mail.example.com"), ("phone", "+1 (555) 555-5657"), ("card", "4111 1111 1111 1111")]
    assert found[2] == [("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "1.2.3.4")]
    assert found[3] == [("email", "a@b.c"), ("email", "+d@e.f"), ("email", "p@q.rs")]
    assert found[4] == []
    assert found[13] == [("phone", "555-0199")]
    clean = {r.doc_id: r.text for r in personal_data.redact(table).collect()}
    assert clean[1] == "write to <email> or <phone>, card <card>." and clean[13] == "phone: <phone> and size: 12"
    assert personal_data.redact(table).columns == table.columns


def test_patterns_in_running_text(docs):
    # Made-up sentences: two patterns around telephone numbers, of which one also introduces ordinary counts.
    texts = [f"Please call me on +1 555 010 {1000 + i} today" for i in range(6)]
    texts += [f"ref: +1 555 010 {2000 + i}" for i in range(6)] + [f"ref: {17 + i} boxes" for i in range(6)] + [f"order no {100000 + i}" for i in range(9)]
    texts += ["You can call me on 555-0110.", "call me on 17 May", "order no 555-0110"]
    clean = {r.doc_id: r.text for r in personal_data.redact(docs(texts)).collect()}
    assert clean[27] == "You can call me on <phone>." and clean[0] == "Please call me on <phone> today"
    assert [clean[i] for i in range(12, 27)] == texts[12:27] and clean[28] == texts[28] and clean[29] == texts[29]


def test_fixed_formats_equal_a_plain_search(docs):
    rng = random.Random(8)
    parts = ["ann@x.org", "1.2.3.4", "300.1.1.1", "+1 555 010 1234", "4111 1111 1111 1111", "word", "é", "a@b", "7", "\n", "x.y@z.co.uk,"]
    texts = [" ".join(rng.choices(parts, k=rng.choice([3, 30, 700]))) for _ in range(40)]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for row in personal_data.find(docs(texts)).collect():
        text = texts[row.doc_id]
        want = [("email", m.start(), m.end()) for m in email.finditer(text)]
        want += [("ip", m.start(), m.end()) for m in address.finditer(text) if max(map(int, m[0].split("."))) < 256]
        assert sorted((s.kind, s.start, s.end) for s in row.base if s.kind in ("email", "ip")) == sorted(want)


def test_long_texts_take_little_time(docs):
    texts = ["ab:" * 100_000, "1.2.3.4 " * 20_000, "a" * 300_000, "word " * 60_000]
    start = time.monotonic()
    found = {r.doc_id: len(r.spans) for r in personal_data.find(docs(texts)).collect()}
    assert found == {0: 0, 1: 20_000, 2: 0, 3: 0} and time.monotonic() - start < 90


def test_empty_tables(docs):
    empty = docs(ODD).limit(0)
    for operator in (quality_rules.ledger, exact_dedup.decide, minhash_dedup.group, personal_data.find):
        assert operator(empty).count() == 0
