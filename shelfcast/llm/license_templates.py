"""License notice templates used by the license scanner, labeled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license's notice text."""

    license_id: str
    category: str
    text: str


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

# (SPDX identifier, name, version)
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# (short name, long name, category)
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_notice_templates(
    license_id: str, category: str, *notices: str
) -> list[Template]:
    spdx_tag = f"SPDX-License-Identifier: {license_id}"
    return [Template(license_id, category, notice) for notice in (*notices, spdx_tag)]


def _build_templates() -> tuple[Template, ...]:
    templates = [
        *_build_notice_templates(
            "CC0-1.0", "public_domain", "CC0 1.0 Universal Public Domain Dedication"
        ),
        *_build_notice_templates(
            "Unlicense",
            "public_domain",
            "This is free and unencumbered software released into the public domain.",
        ),
        *_build_notice_templates(
            "MIT", "permissive", _MIT, "Licensed under the MIT License"
        ),
        *_build_notice_templates(
            "ISC", "permissive", _ISC, "Licensed under the ISC License"
        ),
        *_build_notice_templates(
            "BSD-2-Clause", "permissive", _BSD_TWO_CLAUSES, "the BSD 2-Clause License"
        ),
        *_build_notice_templates(
            "BSD-3-Clause",
            "permissive",
            f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
            "the BSD 3-Clause License",
        ),
        *_build_notice_templates(
            "Apache-2.0", "permissive", _APACHE, "under the Apache License, Version 2.0"
        ),
        *_build_notice_templates(
            "MPL-2.0", "copyleft", _MOZILLA, "the Mozilla Public License, Version 2.0"
        ),
        Template(
            "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."
        ),
    ]
    for license_id, name, version in _GNU_LICENSES:
        header = _GNU.format(name=name, version=version)
        templates += _build_notice_templates(
            license_id, "copyleft", header, f"the {name}, version {version}"
        )
    for short_name, long_name, category in _CREATIVE_COMMONS:
        notices = (
            f"Licensed under CC {short_name} 4.0",
            f"Creative Commons {long_name} 4.0 International",
        )
        templates += _build_notice_templates(f"CC-{short_name}-4.0", category, *notices)
    return tuple(templates)


TEMPLATES = _build_templates()

# Keyword prefilter for candidate notices. The regex behaves the same in Java and Python.
LICENSE_CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|permission|redistribut|rights\W+reserved|public\W+domain"
    r"|creative\W+commons|cc[ -]by"
)

# Adding or removing any of these words changes the license. The same applies to version numbers.
DISTINGUISHING_WORDS = frozenset(
    "no not never neither only except without later lesser affero mit isc bsd apache mozilla gnu "
    "gpl lgpl agpl mpl unlicense cc cc0 nc nd sa noncommercial noderivatives sharealike "
    "commercial".split()
)
