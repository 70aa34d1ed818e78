"""Licence notices in made-up documents."""

from __future__ import annotations

import random

from spindlewise.llm.license_scan import NOTICES, find_licenses


def test_notices_are_found_and_other_text_is_not(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randrange(2, 8))) for _ in range(500)] + ["the", "under", "license", "free"]
    line = lambda: " ".join(rng.choices(words, k=30))
    docs, expected = [], set()
    for i, (family, notice) in enumerate((f, n) for f, notices in NOTICES.items() for n in notices):
        docs.append((i, f"{line()}\n\n{notice.upper() if i % 3 == 0 else notice}\n{line()}"))
        expected.add((i, 2, family))
    docs += [(100 + i, "\n".join(line() for _ in range(8))) for i in range(100)]
    docs += [(300, None), (301, ""), (302, "They read the license under the version of the public work."), (303, line() * 2000)]
    found = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.license) for r in found} == expected
    assert all(0 < r.confidence <= 1 and r.similarity >= 0.8 for r in found)
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string, license int")).count() == 0


WRAPPED = {
    "mit": """/*
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 */""",
    "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or""",
    "lgpl": """// This library is free software; you can redistribute it and/or
// modify it under the terms of the GNU Lesser General Public
// License as published by the Free Software Foundation; either""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""",
    "apache-2.0": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.""",
}
UNSEEN = {
    "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl",
    "The code is licensed under the Apache License 2.0": "apache-2.0", "Distributed under the MIT license, see LICENSE.": "mit",
    "You may share these pictures under CC BY-SA 3.0 if you name us.": "cc-by-sa",
    "Published under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": "cc-by-nc-sa",
    "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "gpl", "Apache License Version 2.0, January 2004": "apache-2.0",
    "Creative Commons Attribution 4.0 International": "cc-by", "License: MIT": "mit", "distributed under GPL version 2": "gpl",
    "This file is available under the BSD license.": "bsd", "It comes under the terms of the GNU Affero General Public License v3": "agpl",
}


def test_wrapped_and_unseen_notices(spark):
    rng = random.Random(2)
    line = lambda: " ".join("".join(rng.choices("abdeilnorst", k=5)) for _ in range(12))
    notices = [(text, family) for family, text in WRAPPED.items()] + list(UNSEEN.items())
    docs = [(i, f"{line()}\n{text}\n{line()}") for i, (text, _) in enumerate(notices)]
    found = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.license) for r in found) == [
        (i, 2 if text.startswith("/*") else 1, family) for i, (text, family) in enumerate(notices)]
    assert {r.notice for r in found if r.doc_id == 3} == {WRAPPED["bsd"].replace("\n", " ")}


def test_held_out_wordings_and_clean_text(spark):
    """Notices with words added or left out, none of them a known wording: most are found, and ordinary
    sentences about licences are not."""
    rng = random.Random(6)
    known = [(family, notice.split()) for family, notices in NOTICES.items() for notice in notices if len(notice.split()) > 9]
    docs = []
    for i in range(300):
        family, words = rng.choice(known)
        at = rng.randrange(len(words))
        docs.append((i, " ".join([*words[:at], rng.choice(["really", "mostly", "hereby"]), *words[at + 1:]]), family))
    clean = ["Drivers must renew their license every five years.", "The public library grants free access to this version.",
             "General terms apply to the work of the foundation.", "He got a creative job at the common house in April."]
    docs += [(1000 + i, text, None) for i, text in enumerate(clean * 5)]
    found = {(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(docs, "doc_id long, text string, family string")).collect()}
    right = sum((i, family) in found for i, _, family in docs[:300])
    assert right >= 0.9 * 300 and not any(i >= 1000 for i, _ in found)
