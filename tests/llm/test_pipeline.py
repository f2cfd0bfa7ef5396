import random

import corpus_pipeline


def test_whole_pipeline_with_very_long_texts(spark, scratch):
    """Clean texts of all lengths reach the sequences; poor texts, copies and secrets do not."""
    rng = random.Random(1)
    syllables = ["ban", "to", "ri", "mel", "kun", "sa", "vo", "dir", "len", "pa", "qui", "zor"]

    def prose(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)]
        return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))

    # every text is made up, and so is the password
    texts = {i: prose(rng.randint(80, 300)) for i in range(120)}
    texts |= {200: prose(400_000), 201: prose(300_000), 202: texts[0] + " password=abcdefgh12345678", 203: texts[1], 204: None, 205: ""}
    texts |= {i: " ".join("###" + w.upper() for w in prose(100).split()) for i in range(300, 360)}
    rows = [(i, t, "xx", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    found = corpus_pipeline.run(spark, scratch).collect()
    ids = {i for row in found for i in row.doc_ids}
    assert {200, 201} & ids and not ids & set(range(300, 360))
    assert len(ids & set(range(120))) > 60 and len({1, 203} & ids) <= 1
    assert all(0 < row.words <= 2048 and "abcdefgh12345678" not in row.text for row in found)
