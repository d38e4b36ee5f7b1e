"""Known licence notices as (label, text): short statements, notices put into files, and paragraphs of whole licences."""

from __future__ import annotations

import re
from collections import defaultdict
from importlib import resources

# (label, names used in statements, start of the SPDX identifier).
NAMES = [
    ("agpl", ["gnu affero general public license", "affero general public license", "gnu agpl", "agpl", "agplv3"], "agpl"),
    ("apache-2", ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 license", "apache 2 0"], "apache 2"),
    ("bsd", ["bsd license", "bsd 2 clause license", "bsd 3 clause license", "2 clause bsd license", "3 clause bsd license",
             "new bsd license", "simplified bsd license", "modified bsd license"], "bsd"),
    ("cc-by", ["creative commons attribution 4 0", "creative commons attribution 3 0", "cc by 4 0", "cc by 3 0"], "cc by 4"),
    ("cc-by-nc", ["creative commons attribution noncommercial 4 0", "creative commons attribution noncommercial 3 0", "cc by nc 4 0", "cc by nc 3 0"], "cc by nc"),
    ("cc-by-nc-nd", ["creative commons attribution noncommercial noderivatives 4 0", "creative commons attribution noncommercial noderivs 3 0",
                     "cc by nc nd"], "cc by nc nd"),
    ("cc-by-nc-sa", ["creative commons attribution noncommercial sharealike 4 0", "creative commons attribution noncommercial sharealike 3 0",
                     "cc by nc sa"], "cc by nc sa"),
    ("cc-by-nd", ["creative commons attribution noderivatives 4 0", "creative commons attribution noderivs 3 0", "cc by nd"], "cc by nd"),
    ("cc-by-sa", ["creative commons attribution sharealike 4 0", "creative commons attribution sharealike 3 0", "cc by sa"], "cc by sa"),
    ("cc0", ["creative commons zero", "cc0 1 0", "cc0"], "cc0"),
    ("gpl", ["gnu general public license", "gnu gpl", "gpl", "gplv2", "gplv3"], "gpl"),
    ("isc", ["isc license"], "isc"),
    ("lgpl", ["gnu lesser general public license", "lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl",
              "lgplv2", "lgplv3"], "lgpl"),
    ("mit", ["mit license", "mit licence", "expat license"], "mit"),
    ("mpl-2", ["mozilla public license", "mpl 2 0", "mpl"], "mpl"),
    ("unlicense", ["unlicense"], "unlicense"),
]
# With "is" in front, the name of a licence in passing stays below the share that a statement needs.
STATEMENTS = ["is licensed under the {}", "is released under the {}", "is distributed under the {}", "is available under the {}",
              "is under the terms of the {}", "is licensed under a {}"]
# Names of up to three words are too short to reach the share in passing.
SHORT_STATEMENTS, LONG_STATEMENTS = ["licensed under {}", "released under {}"], ["is licensed under {}", "is released under {}"]
WARRANTY = ("the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
            "merchantability fitness for a particular purpose and noninfringement in no event shall the authors {}be liable for any claim damages or "
            "other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or "
            "other dealings in the software")
FILE_NOTICES = [
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
            "documentation and or other materials provided with the distribution"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
            "this software without specific prior written permission"),
    ("bsd", "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not "
            "limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("bsd", "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential "
            "damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the "
            "above copyright notice and this permission notice appear in all copies"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of "
            "merchantability and fitness"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute "
            "sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", WARRANTY.format("or copyright holders ")),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled "
                  "binary for any purpose commercial or non commercial and by any means"),
    ("unlicense", "in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright interest in "
                  "the software to the public domain"),
    ("unlicense", WARRANTY.format("")),
]
# (label, file) of whole licences; but for its name and one section, the Affero licence is the GPL 3.
TEXTS = [("agpl", "gpl-3"), ("apache-2", "apache-2"), ("gpl", "gpl-2"), ("gpl", "gpl-3"), ("lgpl", "lgpl-2"), ("lgpl", "lgpl-2.1"),
         ("lgpl", "lgpl-3"), ("mpl-2", "mpl-2")]
# Shorter paragraphs are headings and phrases of everyday use.
LEAST_WORDS = 20
# Licences also name each other, so paragraphs are split at names, which are left to the statements.
NAMED = re.compile(r"(?:gnu\s+)?(?:(?:lesser|affero|library|general|mozilla|apache)\s+)+(?:public\s+)?licenses?|(?:gnu\s+)?\bl?gpl\b", re.IGNORECASE)


def paragraphs(name: str) -> list[str]:
    text = resources.files("ridelake.llm").joinpath("license_texts", f"{name}.txt").read_text(encoding="utf-8")
    pieces = [piece for paragraph in re.split(r"\n\s*\n", text) for piece in NAMED.split(paragraph)]
    words = [re.findall(r"\w+", piece.lower()) for piece in pieces]
    return [" ".join(w) for w in words if len(w) >= LEAST_WORDS]


def telling_paragraphs() -> list[tuple[str, str]]:
    """Paragraphs of whole licences, without those that another licence has too, in much the same words."""
    found = [(label, p) for label, name in TEXTS for p in paragraphs(name)]
    runs = lambda text: list(zip(*(text.split()[i:] for i in range(3))))
    labels = defaultdict(set)
    for label, p in found:
        for run in runs(p):
            labels[run].add(label)
    return [(label, p) for label, p in found if sum(len(labels[run]) == 1 for run in runs(p)) > 0.6 * len(runs(p))]


def all_notices() -> list[tuple[str, str]]:
    short = [(label, form.format(name)) for label, names, _ in NAMES for name in names
             for form in [*STATEMENTS, *(SHORT_STATEMENTS if len(name.split()) <= 3 else LONG_STATEMENTS)]]
    spdx = [(label, f"spdx license identifier {start}") for label, _, start in NAMES]
    return list(dict.fromkeys([*short, *spdx, *FILE_NOTICES, *telling_paragraphs()]))
