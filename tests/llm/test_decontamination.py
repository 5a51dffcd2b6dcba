import random

from crustline.llm import decontamination
from tests.llm.data import documents, odd_texts, sentence


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_best_match_is_the_least_edit_distance_to_a_part():
    rng = random.Random(2)
    for _ in range(500):
        item, text = ([rng.randrange(3) for _ in range(rng.randint(low, 9))] for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            row, before = [i], row
            for j, y in enumerate(text, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        assert decontamination.best_match(item, text)[0] == min(row)


def test_planted_items_are_found_and_clean_documents_stay(spark):
    rng = random.Random(4)
    benchmark = [sentence(rng, rng.randint(10, 50)) for _ in range(40)]
    planted = []
    for item in benchmark:
        words = item.split()
        for _ in range(int(0.15 * len(words))):
            words[rng.randrange(len(words))] = "edited"
        planted.append(f"{sentence(rng, 30)} {' '.join(words).upper()} {sentence(rng, 30)}")
    clean = odd_texts(9)
    table = documents(spark, planted + clean)
    rows = decontamination.benchmark_matches(table, items(spark, [*benchmark, None, "", "too short"])).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert len(found & {(i, i) for i in range(40)}) >= 39
    assert all(r.doc_id < 40 for r in rows)
    exact = [r for r in rows if r.edits == 0]
    assert all(r.last_word - r.first_word + 1 == len(benchmark[r.item_id].split()) for r in exact)
    left = decontamination.without_benchmark_items(table, items(spark, benchmark))
    assert left.columns == table.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id >= 40) == list(range(40, 40 + len(clean)))


def test_copies_are_found_at_every_item_length():
    rng = random.Random(8)
    for size in range(1, 41):
        found = 0
        for _ in range(50):
            item = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            copy = list(item)
            for _ in range(int(0.2 * size)):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], ["new"], ["new", copy[at]]])
            block = decontamination.ItemBlock(0.2)
            block.add(7, " ".join(item))
            block.index()
            texts = [sentence(rng, 20), f"{sentence(rng, 9)} {' '.join(copy)} {sentence(rng, 9)}", " ".join(copy)]
            found += {text for text, *_ in block.matches([t.encode() for t in texts])} == {1, 2}
        assert found == 50 if size < decontamination.WALK_WORDS else found >= 45, (size, found)


def test_items_in_scripts_without_spaces(spark):
    table = documents(spark, ["他说：今天天气很好，我们去公园。然后走了", "明天会下雨"])
    rows = decontamination.benchmark_matches(table, items(spark, ["今天天气很好，我们去公园", "วันนี้"])).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in rows] == [(0, 0, 0)]


def test_no_items_and_no_documents(spark):
    table = documents(spark, ["some text"])
    assert decontamination.benchmark_matches(table, items(spark, [])).count() == 0
    assert decontamination.benchmark_matches(documents(spark, []), items(spark, [sentence(random.Random(1), 20)])).count() == 0
