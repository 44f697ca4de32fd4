"""Test benchmark decontamination on synthetic questions, and on the sample corpus against exact 13-gram matching."""

import re

from ebbmark.llm import queries
from ebbmark.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    benchmark,
    collect_by_id,
    documents,
    collect_doc_ids,
    generate_prose,
    with_extra_columns,
)

QUESTION = (
    "{0} walks {2} {4} to the market while {1} rides {3} {4} to the harbour. "
    "How much farther does {1} travel than {0} if both return the same way?"
)
ITEM = QUESTION.format("Alice", "Bob", 3, 12, "km")
SHORT_ITEM = "What is the capital of Ruritania?"


def embedded(passage: str) -> str:
    return f"{generate_prose(1, 200)} {passage}\n{generate_prose(2, 200)}"


def test_flags_sample_documents_with_13_gram_overlap(spark, corpus, corpus_texts):
    def ngrams(text: str) -> set:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    item_ngrams = set().union(
        *(
            ngrams(row.text)
            for row in queries.read_table(spark, corpus, "benchmark").collect()
        )
    )
    actual = {
        doc_id: row.contaminated
        for doc_id, row in collect_by_id(queries.decontamination(spark, corpus)).items()
    }
    assert actual == {
        doc_id: not item_ngrams.isdisjoint(ngrams(text))
        for doc_id, text in corpus_texts.items()
    }
    assert any(actual.values())


def test_detects_consistently_substituted_numbers_names_and_units():
    inconsistent_template = QUESTION.replace("does {1}", "does Zoe").replace(
        "than {0}", "than Max"
    )
    cases = {
        ITEM: (True, False),
        ITEM.upper(): (True, False),
        ITEM.lower().replace(" ", "  ,\n"): (True, False),
        QUESTION.format("Mary Ann", "Émile", "1,200.5", "twenty-five", "miles"): (
            True,
            True,
        ),
        QUESTION.format("Bob", "Alice", 12, 3, "km"): (True, True),
        ITEM.replace("harbour", "little port"): (True, False),
        inconsistent_template.format("Ian", "Eva", 1, 2, "m"): (False, False),
        " ".join(ITEM.split()[:13]): (True, False),
        " ".join(ITEM.split()[:12]): (False, False),
        SHORT_ITEM.replace("Ruritania", "Freedonia"): (True, True),
        "What is the colour of Ruritania? Yes. 1 2 3": (False, False),
    }
    items = benchmark([ITEM, SHORT_ITEM, "Yes", "1 2 3"])
    actual = collect_by_id(
        flag_contaminated(documents(list(map(embedded, cases))), items)
    )
    assert (
        dict(
            zip(
                cases,
                ((row.contaminated, row.reparameterised) for row in actual.values()),
            )
        )
        == cases
    )
    assert [actual[doc_id].coverage for doc_id in (0, 3, 7, 8)] == [
        1.0,
        1.0,
        13 / len(ITEM.split()),
        0.0,
    ]


def test_detects_numeric_questions_with_substituted_numbers():
    def format_numbers(start: int, count: int) -> str:
        return ", ".join(map(str, range(start, start + count)))

    items = [
        "Find the mean of 12, 15, 19, 22 and 30",
        "Solve 3x + 5y = 21 and 2x - 4y = 8 for x and y",
        f"Solve {format_numbers(1, 30)} for the sum",
        f"What is the median of {format_numbers(1, 3000)}",
        f"Find {format_numbers(1, 14)}",
    ]
    cases = {
        "Find the mean of 7, 41, 3, 18 and 96": (0, 1.0),
        "Solve 7x + 2y = 40 and 9x - 6y = 1 for x and y": (1, 1.0),
        "Solve 7x + 7y = 7 and 7x - 7y = 7 for x and y": (None, 0.0),
        f"Solve {format_numbers(5000, 30)} for the sum": (2, 1.0),
        f"What is the median of {format_numbers(5000, 3000)}": (3, 1.0),
        f"What is the median of {format_numbers(5000, 20)}": (3, 25 / 3005),
        f"Find {format_numbers(5000, 14)}": (None, 0.0),
        format_numbers(5000, 3000): (None, 0.0),
    }
    item_halves = [
        f"Solve {format_numbers(5000, 15)}",
        f"{format_numbers(5015, 15)} for the sum",
    ]
    docs = documents([*cases, *map(embedded, cases), *item_halves]).coalesce(1)
    actual = [
        (row.item_id, row.coverage)
        for row in collect_by_id(flag_contaminated(docs, benchmark(items))).values()
    ]
    assert actual == [*cases.values(), *cases.values(), (None, 0.0), (None, 0.0)]


def test_matches_do_not_cross_document_boundaries():
    words = ITEM.split()
    docs = documents(
        [" ".join(words[start : start + 7]) for start in range(0, len(words), 7)]
    ).coalesce(1)
    assert (
        flag_contaminated(docs, benchmark([ITEM])).where("contaminated").collect() == []
    )


def test_handles_edge_case_documents_and_benchmark_items():
    texts = [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} İ {ITEM}",
        ITEM,
        "clean",
        "clean",
        ITEM,
    ]
    docs = with_extra_columns(
        documents(texts, doc_id=[*range(10), 10, 10, 11, None]),
        "contaminated",
        "hash",
        "row",
    )
    items = benchmark([None, "", ITEM, ITEM])
    items = items.union(items).union(
        items.selectExpr("NULL", "text").where("text = ''")
    )
    flagged = collect_by_id(flag_contaminated(docs, items).where("contaminated"))
    assert {doc_id: (row.n_items, row.item_id) for doc_id, row in flagged.items()} == {
        9: (2, 2),
        10: (2, 2),
    }
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert collect_doc_ids(clean_df) == [*range(9), 11, None]


def test_handles_empty_inputs():
    assert flag_contaminated(documents([]), benchmark([ITEM])).collect() == []
    assert tuple(flag_contaminated(documents([ITEM]), benchmark([])).first()) == (
        0,
        False,
        0,
        None,
        0.0,
        False,
    )


def test_shared_preamble_does_not_cause_join_explosion():
    preamble = "read the passage below with care and then choose the single best answer from the options that follow"
    items = benchmark(
        [
            f"{preamble} question {generate_prose(seed, 12).lower()}"
            for seed in range(3000)
        ]
    )
    docs = documents(
        [
            f"{generate_prose(seed, seed % 9).lower()} {preamble} please"
            for seed in range(5000, 25_000)
        ]
    )
    counts_df = (
        flag_contaminated(docs, items)
        .groupBy("contaminated", "n_items", "item_id")
        .count()
    )
    assert list(map(tuple, counts_df.collect())) == [(True, 3000, 0, 20_000)]
