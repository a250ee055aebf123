import numpy as np

from keyedflow.llm import toxicity


def test_words_outside_the_first_sample_are_learnt(spark):
    # Made-up words; thirty of them stand for insults, each in a few texts only.
    rng = np.random.default_rng(3)
    plain, marks = [f"word{i}" for i in range(200)], [f"{chr(97 + i % 26)}{i}blerk" for i in range(30)]

    def text(toxic):
        words = rng.choice(plain, 30).tolist()
        return " ".join(words[:15] + ([str(rng.choice(marks))] if toxic else []) + words[15:])

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on(table.select("doc_id", "text"), table.select("doc_id", "toxic"), per_class=20)
    unseen = [i % 2 == 0 for i in range(200)]
    assert ((model.score([text(x) for x in unseen]) >= 0.5) == unseen).mean() > 0.9
    again = toxicity.train_on(table.select("doc_id", "text").repartition(5), table.select("doc_id", "toxic"), per_class=20)
    assert (again.score([r[1] for r in rows[:50]]) == model.score([r[1] for r in rows[:50]])).all()
