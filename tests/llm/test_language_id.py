import random
import zlib

from tablecraft.llm.language_id import identify_languages, learn_dictionaries, letters_only
from tablecraft.llm.queries import document_languages


def test_held_out_accuracy(spark, sf01):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    found = document_languages(spark, sf01).collect()
    assert len(found) == len(langs)
    held = [r for r in found if r.held_out]
    assert {r.doc_id for r in held} == {i for i in langs if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) / len(held) > 0.95
    assert sum(r.accepted for r in found) / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_long_texts_stay_clear(spark):
    # Two languages made up for this test, with words of different letters.
    rng = random.Random(1)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(400)]
             for lang, letters in (("aa", "aeioubcdfg"), ("bb", "aeiouklmnp"))}
    dictionaries = {lang: " ".join(some).encode() for lang, some in words.items()}
    docs = [(n, " ".join(rng.choices(words["aa"], k=n))) for n in (100, 10_000, 500_000)]
    found = identify_languages(spark.createDataFrame(docs, "doc_id long, text string"), dictionaries).collect()
    assert all(r.lang_pred == "aa" and r.accepted and r.score > 0.05 for r in found)


def test_odd_rows(odd_docs, no_docs):
    learned = learn_dictionaries(odd_docs)
    assert set(learned) == {"en", "de"}
    found = identify_languages(odd_docs, learned)
    assert found.columns == ["doc_id", "text", "lang", "kept", "lang_pred", "score", "accepted"]
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        if not any(c.isalpha() for c in row.text or ""):
            assert (row.lang_pred, row.score, row.accepted) == ("und", 0.0, False)
        else:
            assert row.lang_pred in learned
    assert learn_dictionaries(no_docs) == {}
    assert identify_languages(no_docs, {}).count() == 0
    assert {r.lang_pred for r in identify_languages(odd_docs, {}).collect()} == {"und"}


def test_signs_are_no_letters():
    assert [letters_only(t) for t in ("½ ² ① 12_3", "٣", "x½")] == ["", "", "x½"]
