import random

from adledger.llm import toxicity
from adledger.llm.lexicon import Trie
from tests.llm.samples import documents, make_edge_case_documents, generate_text
from tests.support import create_df, collect_sorted, values

# All insults in this file are synthetic test data and are not directed at anyone.


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_automata_match_reference_edit_distance():
    rng = random.Random(0)

    def generate_word(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    terms = {generate_word("abé", 8): rng.randrange(3) for _ in range(40)} | {
        "a" * 29: 2
    }
    words = [generate_word("abéz", 10) for _ in range(600)] + [
        "a" * 31,
        "a" * 32,
        "a" * 500,
    ]
    for word, term_index, edits in zip(words, *Trie(terms).nearest(words)):
        matches = [
            (distance, i)
            for i, term in enumerate(terms)
            if (distance := edit_distance(word, term)) <= terms[term]
        ]
        assert (edits, term_index) == min(matches, default=(3, -1))


def test_lexicon_without_fuzzy_terms():
    assert Trie({"ab": 0}).nearest(["ab", "abc"])[0].tolist() == [0, -1]
    assert Trie({}).nearest(["ab"])[0].tolist() == [-1]


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You idiot.",
        "what a stupd m0r0n",
        "you patheic id*ot",
        'a " mark, you loser',
    ]
    harmless = [
        'The note read "you are an idiot" and was removed.',
        "The word moron has an ugly history.",
        "Move closer to the lower shelf.",
    ]
    rows = [*enumerate(abusive), *enumerate(harmless, 100), *make_edge_case_documents()]
    docs_df = documents(spark, rows)
    scores = collect_sorted(toxicity.score(docs_df), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [0, 1, 2, 3]
    non_toxic_df = toxicity.drop_toxic(docs_df, toxicity.ToxicityModel())
    assert (
        non_toxic_df.columns == docs_df.columns
        and non_toxic_df.count() == len(rows) - 4
    )


def test_filter_matches_scores_in_single_scan_without_shuffle(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        (n, generate_text(n, 900) + " you idiot" * (n % 3 == 0)) for n in range(1500)
    ]
    documents(spark, rows + make_edge_case_documents()).write.parquet(
        f"{tmp_path}/docs"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    non_toxic_df = toxicity.drop_toxic(docs_df, toxicity.ToxicityModel())
    assert values(non_toxic_df, "doc_id") == values(
        toxicity.score(docs_df).filter("score < 0.5"), "doc_id"
    )
    assert non_toxic_df.count() == 1000 + len(make_edge_case_documents())
    plan = non_toxic_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert toxicity.drop_toxic(
        docs_df.filter("doc_id < 0"), toxicity.ToxicityModel()
    ).isEmpty()


def test_learns_new_terms_but_ignores_words_from_duplicated_text(spark):
    rng = random.Random(1)
    slurs = ["grobnak", "fleemish", "skarnwit"]
    duplicated_text = "lantern meadow harbour violin"

    def make_text(n):
        halves = (
            f"{generate_text(n * 2 + k, 15)} {rng.choice(slurs) * (n % 5 == 0)}"
            for k in (0, 1)
        )
        return " ".join(halves)

    rows = [(n, make_text(n)) for n in range(400)] + [
        (n, f"{duplicated_text} idiot") for n in range(400, 430)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 1) for n in range(400, 430)
    ]
    label_rows += [(None, 1), (301, None), (0, 0), (9000, 0)]
    labels_df = create_df(spark, "doc_id long, toxic int", label_rows)
    model = toxicity.fit(documents(spark, rows + make_edge_case_documents()), labels_df)
    held_out_rows = [
        *rows[300:400],
        (500, f"{generate_text(1, 9)} grobnack fleemsh"),
        (501, duplicated_text),
    ]
    flagged_df = toxicity.score(documents(spark, held_out_rows), model).filter(
        "score >= 0.5"
    )
    assert values(flagged_df, "doc_id") == [*range(300, 400, 5), 500]


def test_no_documents_or_labels(spark):
    model = toxicity.fit(
        documents(spark, []), create_df(spark, "doc_id long, toxic int", [])
    )
    assert model == toxicity.ToxicityModel()
    assert collect_sorted(toxicity.score(documents(spark, []), model)) == []
    assert values(toxicity.score(documents(spark, [(1, None)])), "score < 0.1") == [
        True
    ]
