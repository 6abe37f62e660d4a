"""Questions are planted in made-up documents as they are, with other values, and with inconsistent ones."""

import random
from collections import Counter, defaultdict

from daybook.llm.decontaminate import benchmark_leaks, find_leaks

QUESTION = (
    "Yesterday Maria bought 12 apples and 12 pears for 7 dollars, then gave Maria's brother Peter half of them; "
    "how many pieces of fruit does he have now?"
)
OTHER = QUESTION.replace("Maria", "Ivan").replace("12", "40").replace("7 dollars", "9 euros").replace("Peter", "Anna")
MIXED = QUESTION.replace("12 pears", "13 pears")
FILLER = "Some unrelated words come first and go on for a while. "


def leaks(df):
    return {(r["doc_id"], r["item_id"]): r["same_values"] for r in df.collect()}


def test_finds_questions_with_the_same_or_other_values(spark):
    docs = [
        (1, FILLER + QUESTION + " " + FILLER), (2, FILLER + OTHER), (3, FILLER + MIXED), (4, FILLER * 5), (5, None), (6, ""),
        (7, QUESTION.upper()[:20]), (8, "1 2 3 4 5 6 7 8 9 " * 9), (None, QUESTION), (1, FILLER + QUESTION),
    ]
    items = [(10, QUESTION), (11, "too short"), (12, None), (13, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"), (10, QUESTION)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS hash", "2 AS place")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert leaks(find_leaks(docs, items)) == {(1, 10): True, (2, 10): False, (None, 10): True}
    assert find_leaks(docs.where("doc_id > 99"), items).count() == 0
    assert find_leaks(docs, items.where("item_id > 99")).count() == 0


def test_finds_copies_of_short_items_and_of_items_full_of_numbers(spark):
    """The questions are made up."""
    series, short, plain = "What is the next number: 2, 4, 8, 16, 32, 64, 128?", "Who wrote Faust?", "Name the largest moon that orbits Saturn in 1 word."
    docs = [(1, FILLER + series + " " + FILLER), (2, FILLER + short), (3, "Who wrote it? Faust?"), (4, FILLER + plain.lower()), (5, FILLER + series[:40])]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(10, series), (11, short), (12, plain)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["n_words"], r["place"], r["same_values"]) for r in find_leaks(docs, items).collect()}
    assert found == {(1, 10): (12, 11, True), (2, 11): (3, 11, True), (4, 12): (10, 11, True)}


def test_names_are_slots_wherever_they_stand(spark):
    """The questions are made up."""
    docs = [(1, FILLER + "Eva has 2 apples. Max has 6 pears. Ida has 8 plums. Jon has 4 figs."), (2, "1) Lyon lies 40 miles from the town of Vienne")]
    items = [(10, "Tom has 3 apples. Ann has 5 pears. Kim has 7 plums. Lee has 9 figs."), (11, "Paris lies 12 km from the town of Melun")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert leaks(found) == {(1, 10): False, (2, 11): False}


def test_different_values_may_become_equal(spark):
    docs = spark.createDataFrame([(1, FILLER + QUESTION.replace("12", "9").replace("7 dollars", "9 dollars"))], "doc_id long, text string")
    assert leaks(find_leaks(docs, spark.createDataFrame([(10, QUESTION)], "item_id long, text string"))) == {(1, 10): False}


def test_names_of_several_words_are_one_slot(spark):
    """The questions are made up."""
    item = "At noon Ann gave Bob 3 of her pears, and then Bob ate one of them on the way home"
    docs = [
        (1, FILLER + item.replace("Ann", "Mary Ann").replace("Bob", "Jean Luc Roy")), (2, "Question " + item), (3, item.replace("Ann", "Al").replace("Bob", "Jo")),
        (4, item.replace("Ann", "Mary Ann").replace("then Bob", "then Jim").replace("gave Bob", "gave Tim")),
    ]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(10, item)], "item_id long, text string"))
    assert leaks(found) == {(1, 10): False, (2, 10): True, (3, 10): False}


def test_short_items_count_only_where_they_stand_alone(spark):
    """The questions are made up."""
    items = [(10, "Paris"), (11, "Is it"), (12, "The sky is blue")]
    docs = [(1, "Paris. Is it?\nParis"), (2, "He says the sky is blue today."), (3, "True or false: the sky is blue."), (4, "- \nThe sky is blue\nand so on")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert leaks(found) == {(3, 12): True, (4, 12): True}


def shared_windows(text, item, width=8):
    """Most windows that two lists of words share on one alignment."""
    starts = defaultdict(list)
    for i in range(len(item) - width + 1):
        starts[*item[i : i + width]].append(i)
    shifts = Counter(at - i for at in range(len(text) - width + 1) for i in starts.get((*text[at : at + width],), ()))
    return max(shifts.values(), default=0)


def test_same_words_against_all_pairs(spark):
    """Made-up lower-case texts, so nothing is a slot; all share phrases, and those of under twelve words must not count."""
    rng = random.Random(7)
    draw = lambda n: rng.choices("oak elm ash fir yew bay box may".split(), k=n)
    phrases = [draw(n) for n in (7, 9, 11, 12, 15, 20)]
    mixed = lambda: draw(rng.randint(0, 9)) + rng.choice(phrases) + draw(rng.randint(0, 9)) + rng.choice(phrases)
    items, docs = [mixed() for _ in range(30)], [mixed() + mixed() for _ in range(150)]
    table = lambda texts, name: spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], f"{name} long, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_words"] for r in find_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()}
    common = {(d, i): shared_windows(doc, item) + 7 for d, doc in enumerate(docs) for i, item in enumerate(items)}
    want = {pair: n for pair, n in common.items() if n >= 12}
    assert 0 < len(want) < len(common) and found == want


def test_given_documents_against_a_word_by_word_search(spark, small):
    items = {r["item_id"]: r["text"].split() for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()}
    whole = set()
    for r in spark.read.parquet(f"{small}/documents.parquet").collect():
        text = f" {' '.join((r['text'] or '').split())} "
        whole |= {(r["doc_id"], i) for i, words in items.items() if len(words) >= 12 and f" {' '.join(words)} " in text}
    found = leaks(benchmark_leaks(spark, small))
    assert whole and whole <= set(found)
