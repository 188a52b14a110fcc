"""Licences by the notices that files and pages carry; the headers are made up for the test."""

from __future__ import annotations

import pytest

from tablewash.llm.licences import known_sentences, match_rules

GNU = "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the " \
      "Free Software Foundation; {}."
LATER = "either version {} of the License, or (at your option) any later version"


@pytest.mark.parametrize(("text", "licences"), [
    (GNU.format("Foo", "General Public License", LATER.format("2")), ["GPL-2.0-or-later"]),
    (GNU.format("This library", "Lesser General Public License", LATER.format("2.1")), ["LGPL-2.1-or-later"]),
    (GNU.format("Foo", "Affero General Public License", LATER.format("3")), ["AGPL-3.0-or-later"]),
    (GNU.format("Foo", "General Public License", "version 2 of the License"), ["GPL-2.0-only"]),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy */", ["MPL-2.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("To the extent possible under law, Foo has waived all copyright and related or neighboring rights to Bar.", ["CC0-1.0"]),
    ("Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("This project is licensed under the terms of the MIT license.", ["MIT"]),
    ("Foo is released under the GPLv3+.", ["GPL-3.0-or-later"]),
    ("Foo is distributed under the GNU GPL v2.", ["GPL-2.0-only"]),
    ("// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR MIT\nint x;", ["GPL-2.0-or-later", "MIT"]),
    ("# SPDX-FileCopyrightText: 2020 Foo\n# SPDX-License-Identifier: Apache-2.0\n", ["Apache-2.0"]),
    ("This project is not licensed under the MIT License.", []),
    ("We like tools released under the MIT License.", []),
])
def test_usual_notices(text, licences):
    assert match_rules(*known_sentences(text)) == licences


GPL3 = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works.
"""
GPL3_END = """
                     END OF TERMS AND CONDITIONS

            How to Apply These Terms to Your New Programs

  If you develop a new program, and you want it to be of the greatest
possible use to the public, the best way to achieve this is to make it
free software which everyone can redistribute and change under these terms.

  To do so, attach the following notices to the program.  It is safest
to attach them to the start of each source file to most effectively
state the exclusion of warranty; and each file should have at least
the "copyright" line and a pointer to where the full notice is found.

    <one line to give the program's name and a brief idea of what it does.>
    Copyright (C) <year>  <name of author>

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""
GPL3_NOTICE = GPL3_END[GPL3_END.index("    This program is free"):]
APACHE = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""
APACHE_END = """   APPENDIX: How to apply the Apache License to your work.

   Copyright [yyyy] [name of copyright owner]

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0
"""


@pytest.mark.parametrize(("text", "licences"), [
    (GPL3, ["GPL-3.0-only"]),
    (GPL3 + GPL3_END, ["GPL-3.0-only"]),
    (GPL3_END, []),
    (GPL3_NOTICE, ["GPL-3.0-or-later"]),
    (GPL3_NOTICE + GPL3 + GPL3_END, ["GPL-3.0-or-later", "GPL-3.0-only"]),
    (GPL3 + GPL3_END + GPL3_NOTICE, ["GPL-3.0-only", "GPL-3.0-or-later"]),
    (APACHE, ["Apache-2.0"]),
    (APACHE + APACHE_END, ["Apache-2.0"]),
    (APACHE + APACHE_END + "\nReleased under the MIT License.\n" + APACHE_END, ["Apache-2.0", "MIT"]),
])
def test_whole_licence_texts(text, licences):
    assert match_rules(*known_sentences(text)) == licences
    assert match_rules(*known_sentences("".join(f"# {line}\n" for line in text.split("\n")))) == licences
