"""Wording of common licence notices.

Each row is a licence and the sentences of one of its notices, in order. ``{a|b}``
stands for either wording and ``…``, after some words, for any others up to the end of
the sentence, as names of holders. Sentences are numbered as they first appear, so new rows go at the end.
"""

from __future__ import annotations

BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
]
FREE = (
    "This {program|library|file|software|package} is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
SHORT = (
    "{SPDX-License-Identifier: {ID}{| only| or later}|{|This {work|project|software|program|library|package|code|file|document|text|page|site} is }"
    "{licensed|released|distributed|published|available} under {|the terms of }{|the |a }{NAME}{| license}}."
)
# What short notices call each licence.
NAMES = {
    "MIT": "MIT",
    "Apache-2.0": "Apache {|License }{|Version |v}2.0",
    "GPL-2.0": "{GNU General Public License|GNU GPL|GPL} {|version |v}2{|.0}",
    "GPL-3.0": "{GNU General Public License|GNU GPL|GPL} {|version |v}3{|.0}",
    "LGPL-2.1": "{GNU Lesser General Public License|GNU LGPL|LGPL} {|version |v}2.1",
    "LGPL-3.0": "{GNU Lesser General Public License|GNU LGPL|LGPL} {|version |v}3{|.0}",
    "AGPL-3.0": "{GNU Affero General Public License|GNU AGPL|AGPL} {|version |v}3{|.0}",
    "MPL-2.0": "{Mozilla Public License|MPL} {|version |v}2.0",
    "EPL-2.0": "{Eclipse Public License|EPL} {|version |v}2.0",
    "BSD-2-Clause": "{BSD 2-Clause|2-Clause BSD|Simplified BSD}",
    "BSD-3-Clause": "{BSD 3-Clause|3-Clause BSD|New BSD|Modified BSD}",
    "ISC": "ISC",
    "Zlib": "zlib",
    "BSL-1.0": "Boost Software License {|version }1.0",
    "CC0-1.0": "{CC0 1.0|Creative Commons Zero 1.0}{| Universal}",
    "CC-BY-4.0": "{CC BY|Creative Commons Attribution} 4.0{| International}",
    "CC-BY-SA-4.0": "{CC BY-SA|Creative Commons Attribution-ShareAlike} 4.0{| International}",
    "CC-BY-ND-4.0": "{CC BY-ND|Creative Commons Attribution-NoDerivatives} 4.0{| International}",
    "CC-BY-NC-4.0": "{CC BY-NC|Creative Commons Attribution-NonCommercial} 4.0{| International}",
    "CC-BY-NC-SA-4.0": "{CC BY-NC-SA|Creative Commons Attribution-NonCommercial-ShareAlike} 4.0{| International}",
    "CC-BY-NC-ND-4.0": "{CC BY-NC-ND|Creative Commons Attribution-NonCommercial-NoDerivatives} 4.0{| International}",
}
NOTICES = [
    ("MIT", ["Released under the MIT License."]),
    ("MIT", [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0."]),
    ("Apache-2.0", [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at",
    ]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3."]),
    ("GPL-3.0", ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0."]),
    ("CC-BY-NC-4.0", ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."]),
    ("BSD-2-Clause", [*BSD, "This software is provided by … \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed."]),
    ("BSD-3-Clause", [*BSD, "{Neither the name|The name} … be used to endorse or promote products derived from this software without specific prior written permission."]),
    ("BSD-4-Clause", [*BSD, "All advertising materials mentioning features or use of this software must display the following acknowledgement:"]),
    ("ISC", ["Permission to use, copy, modify, {and/or|and} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."]),
    ("0BSD", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    ("Zlib", ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"]),
    ("Apache-2.0", ["Apache License Version 2.0, January 2004"]),
    ("GPL-2.0", ["GNU General Public License Version 2, June 1991"]),
    ("GPL-3.0", ["GNU General Public License Version 3, 29 June 2007"]),
    ("LGPL-2.1", ["GNU Lesser General Public License Version 2.1, February 1999"]),
    ("LGPL-3.0", ["GNU Lesser General Public License Version 3, 29 June 2007"]),
    ("AGPL-3.0", ["GNU Affero General Public License Version 3, 19 November 2007"]),
    ("MPL-2.0", ["Mozilla Public License Version 2.0"]),
    *[
        (licence, [FREE.replace("{0}", name).replace("{1}", version)])
        for licence, name, version in [
            ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
        ]
    ],
    *[(licence, [SHORT.replace("{ID}", licence).replace("{NAME}", name)]) for licence, name in NAMES.items()],
]
