"""Licences stated in one line or by the sentences of their texts."""

from __future__ import annotations

import pytest

from nearfolk.llm.licences import known_sentences, match_rules, scan_licences

MIT = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
{}
This software is provided by the authors "as is"."""
GNU = """/*
 * This program is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation{} either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {} for more details.
 *
 * You should have received a copy of the GNU {}
 * along with this program.  If not, see <https://www.gnu.org/licenses/>.
 */"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""


def gnu(name: str, version: str, mark: str) -> str:
    return GNU.format(":" if mark == "," else ";", name, mark, version, name, name)


ENDORSE = "3. Neither the name of the holder may be used to endorse or promote products."


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("Prose.\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3"]),
        ("Released under the GNU GPL? Released under the MIT Licence.", ["GPL", "MIT"]),
        (gnu("General Public License", "3", ","), ["GPL-3-or-later"]),
        (gnu("General Public License", "2", ";"), ["GPL-2-or-later"]),
        (gnu("Lesser General Public License", "2.1", ";"), ["LGPL-2.1-or-later"]),
        (gnu("Affero General Public License", "3", ","), ["AGPL-3-or-later"]),
        (MPL, ["MPL-2.0"]),
        (APACHE, ["Apache-2.0"]),
        ("Released under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.", ["GPL-2"]),
        ("Use it under the terms of version 2 of the GNU General Public License.", ["GPL-2"]),
        ("Released under the GPLv3. Released under GPL-2.0+.", ["GPL-3", "GPL-2.0-or-later"]),
        ("Available under the GPL v2 or the LGPL v2.1 or later.", ["GPL-2", "LGPL-2.1-or-later"]),
        ("Licensed under the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
        ("Sooner or later a licence and the MIT License are read.", []),
        ("# SPDX-License-Identifier: Apache-2.0", ["APACHE-2.0"]),
        (MIT, ["MIT"]),
        (BSD.format(""), ["BSD-2-Clause"]),
        (BSD.format(ENDORSE) + "\n\n" + MIT, ["BSD-3-Clause", "MIT"]),
        ("Redistributions of source code must retain the above copyright notice.", []),
        ("A licence to drive. We offer no warranty for your licence.", []),
    ],
)
def test_states(text, licences):
    found = match_rules(list(known_sentences(text)))
    assert [name for name, *_ in found] == licences
    assert all(0 <= start < end <= len(text) for _, start, end in found)


def test_odd_rows(spark):
    line = "Released under the MIT License."
    rows = [(1, line, 1), (1, line, 1), (None, line, 1), (2, None, 1), (3, "", 1), (4, "word " * 90_000 + line, 1), (5, "licence", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, licences int")
    found = scan_licences(df).collect()
    assert sorted(row.doc_id or 0 for row in found) == [0, 1, 1, 4]
    assert all([one.licence for one in row.licences] == ["MIT"] for row in found)
    assert scan_licences(df.limit(0)).count() == 0
