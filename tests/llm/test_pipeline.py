"""All stages in a row over a small made-up corpus with odd rows."""

import random

import corpus_pipeline

WORDS = {"aa": "kamo tiru sema roki luta mira".split(), "bb": "schlopf ungbrz eitkrz brzung opfeit".split()}
RUDE = "grobbel fnark"


def prose(rng, lang, n=80):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n)) + "."


def test_stages_keep_what_the_one_before_kept(spark, scratch):
    rng, rows, labels = random.Random(8), [], []
    for i in range(300):
        lang, toxic = ("aa", "bb")[i % 2], i % 10 == 3
        text = prose(rng, lang)
        words = text.split()
        if toxic:
            words[20:20] = [RUDE] * 6
        rows.append((i, " ".join(words), lang, "made up", len(text), "x", None))
        labels.append((i, 1, int(toxic)))
    passage = prose(rng, "aa", 30)
    rows += [(1000, rows[0][1], "aa", "copy", 5, "x", None), (1001, None, None, None, None, None, None), (1002, "", "aa", "", 0, "", ""),
             (1003, "12 34", "aa", "", 5, "", ""), (1004, passage + " " + prose(rng, "aa"), "aa", "", 5, "", ""),
             (1005, prose(rng, "aa") + " " + passage, "aa", "", 5, "", "")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, dedup string, _row string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {1001, 1002, 1003} & set(left["language"]) and len(left["language"]) == 303
    found = {i for i in left["language"] if i not in left["toxicity"]}
    assert found <= {i for i, _, toxic in labels if toxic} and len(found) >= 27
    assert 1000 not in left["near_duplicates"] and 0 in left["near_duplicates"]
    assert passage in left["repeated_passages"][1004] and passage not in left["repeated_passages"][1005]

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(left["repeated_passages"])
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096
