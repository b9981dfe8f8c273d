"""License notices found in texts that hold little else, and told apart from their relatives."""

import pytest

from cuespark.llm.licenses import NOTICES, find_licenses


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    return sorted((r.row.doc_id, r.license, r.row.text[r.start:r.stop]) for r in find_licenses(docs).collect())


@pytest.mark.parametrize("name, which", [("MIT", 2), ("GPL-3.0", 1), ("MPL-2.0", 0)])
def test_notices_that_follow_each_other(spark, name, which):
    notice = NOTICES[name][which].rstrip(".")
    assert found(spark, [notice] * 30) == [(i, name, notice) for i in range(30)]
    assert found(spark, [f"{notice}. " * 5]) == [(0, name, notice)] * 5


GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
       "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
NAMES = ("Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software "
         "without specific prior written permission.\n")
END = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'


def test_relatives_are_told_apart(spark):
    texts = {
        "GPL-3.0": GNU.format("General Public", 3), "GPL-2.0": GNU.format("General Public", 2), "AGPL-3.0": GNU.format("Affero General Public", 3),
        "LGPL-3.0": GNU.format("Lesser General Public", 3), "LGPL-2.1": GNU.format("Lesser General Public", 2.1),
        "BSD-2-Clause": BSD + END, "BSD-3-Clause": BSD + "3. " + NAMES.format("Example Works") + END,
        "BSD-4-Clause": BSD + "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                        "This product includes software developed by Example Works.\n4. " + NAMES.format("Example Works") + END,
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
               "the above copyright notice and this permission notice appear in all copies.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
                "redistribute it freely, subject to the following restrictions:",
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
                   "available at https://www.eclipse.org/legal/epl-2.0/",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC-BY-NC-SA-4.0": "This page is licensed under CC BY-NC-SA 4.0.",
        "CC-BY-SA-3.0": "Text is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."}
    assert [name for _, name, _ in found(spark, list(texts.values()))] == list(texts)
