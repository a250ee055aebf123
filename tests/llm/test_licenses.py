"""License rules on their own examples; all texts are made up here, apart from the wording of public licenses."""

import re

from keyedflow.llm import licenses


def example(pattern: str) -> str:
    """The shortest text a rule's pattern matches: optional parts left out, the first of alternatives taken."""
    text = pattern.replace(".{1,80}", "its authors").replace(" ?", " ").replace("v?", "").replace("d?", "").replace("[cs]", "s")
    text = re.sub(r"\[(.)[^\]]*\]", r"\1", text)
    while "(?:" in text:
        text = re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: "" if m[2] else m[1].split("|")[0], text, count=1)
    return " ".join(text.split())


def test_every_rule_finds_its_own_example(spark):
    rules = licenses.rules()
    texts = [(k, f"xx {example(pattern)} yy") for k, (_, _, pattern, *_) in enumerate(rules)]
    found = licenses.license_finds(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    missed = [texts[r["doc_id"]] for r in found if not r["finds"]]
    assert len(rules) > 200 and not missed


def test_license_texts_headers_and_bare_names(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": {"mit"},
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": {"bsd"},
        " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2": {"gnu-gpl-2"},
        "Terms: Apache 2.0": {"apache-2"},
        "ein Text mit vielen Worten": set(),
        "he kept the permission slip": set(),
    }
    found = licenses.license_finds(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["text"]: {x["label"] for x in r["finds"]} for r in found} == texts
