"""Text templates for the grants and notices of common licenses."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text to match. A match must contain all ``key_words``, which distinguish it from similar templates.

    A long, distinctive ``wording`` needs no keywords.
    """

    license: str
    category: str
    wording: str
    key_words: str


# SPDX identifier -> (category, *names used in notices). Words in brackets are optional.
_LICENSES = {
    "MIT": ("permissive", "[the] MIT [License]"),
    "ISC": ("permissive", "[the] ISC [License]"),
    "BSD-2-Clause": ("permissive", "[the] BSD 2-Clause [License]"),
    "BSD-3-Clause": ("permissive", "[the] BSD 3-Clause [License]"),
    "Apache-2.0": ("permissive", "[the] Apache [License, Version] 2.0"),
    "MPL-2.0": ("copyleft", "[the] Mozilla [Public License, Version] 2.0"),
    "GPL-2.0": (
        "copyleft",
        "[the] GNU General [Public License, version] 2",
        "[the GNU] GPL 2",
    ),
    "GPL-3.0": (
        "copyleft",
        "[the] GNU General [Public License, version] 3",
        "[the GNU] GPL 3",
    ),
    "LGPL-2.1": ("copyleft", "[the] GNU Lesser [General Public License, version] 2.1"),
    "LGPL-3.0": ("copyleft", "[the] GNU Lesser [General Public License, version] 3"),
    "AGPL-3.0": ("copyleft", "[the] GNU Affero [General Public License, version] 3"),
    "CC0-1.0": ("public_domain", "CC0 [1.0]"),
    "Unlicense": ("public_domain", "[the] Unlicense"),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "[a] Creative Commons Attribution 4.0 [International License]",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "[a] Creative Commons Attribution-ShareAlike 4.0 [International License]",
    ),
    "CC-BY-ND-4.0": (
        "no_derivatives",
        "CC BY-ND 4.0",
        "[a] Creative Commons Attribution-NoDerivatives 4.0 [International License]",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "CC BY-NC 4.0",
        "[a] Creative Commons Attribution-NonCommercial 4.0 [International License]",
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        "CC BY-NC-SA 4.0",
        "[a] Creative Commons Attribution-NonCommercial-ShareAlike 4.0 [International License]",
    ),
    "CC-BY-NC-ND-4.0": (
        "non_commercial",
        "CC BY-NC-ND 4.0",
        "[a] Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 [International License]",
    ),
}

_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution."""

_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

_GNU_GRANT = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version."""

# SPDX identifier -> (keywords, published text of the grant paragraph).
# Keywords only distinguish related licenses, other versions and plain dedications; coverage decides the rest.
_GRANTS = {
    "MIT": (
        "",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions""",
    ),
    "ISC": (
        "",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "BSD-2-Clause": ("", _BSD_GRANT),
    "BSD-3-Clause": ("endorse", _BSD_GRANT + _BSD_THIRD_CLAUSE),
    "Apache-2.0": (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    "MPL-2.0": (
        "mozilla 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    "GPL-2.0": ("2", _GNU_GRANT.format("General", "2")),
    "GPL-3.0": ("3", _GNU_GRANT.format("General", "3")),
    "LGPL-2.1": ("lesser 2.1", _GNU_GRANT.format("Lesser General", "2.1")),
    "LGPL-3.0": ("lesser 3", _GNU_GRANT.format("Lesser General", "3")),
    "AGPL-3.0": ("affero 3", _GNU_GRANT.format("Affero General", "3")),
    "Unlicense": (
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
}


def default_templates() -> tuple[Template, ...]:
    """Build templates for each license's grant paragraph, one-line notices and SPDX tag, plus all-rights-reserved."""
    templates = [
        Template(
            "all-rights-reserved",
            "reserved",
            "All rights reserved",
            "reserved rights all",
        )
    ]
    for spdx_id, (category, *names) in _LICENSES.items():
        variants = [(f"spdx {spdx_id}", f"SPDX-License-Identifier: {spdx_id}")]
        variants += [
            (re.sub(r"\[.*?]", " ", f"under {name}"), f"Licensed under {name}")
            for name in names
        ]
        variants += [_GRANTS[spdx_id]] if spdx_id in _GRANTS else []
        templates += [
            Template(spdx_id, category, text, keywords) for keywords, text in variants
        ]
    return tuple(templates)
