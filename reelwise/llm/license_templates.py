"""Standard notice templates for common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


NOTICES = [
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    *[
        LicenseTemplate("MIT", f"{verb} under the MIT License")
        for verb in ("Released", "Licensed", "Distributed")
    ],
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *[
        LicenseTemplate(spdx_id, notice_text.format(name=name, version=version))
        for spdx_id, name, version in [
            ("GPL-2.0", "GNU General Public License", "2"),
            ("GPL-3.0", "GNU General Public License", "3"),
            ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
            ("LGPL-3.0", "GNU Lesser General Public License", "3"),
            ("AGPL-3.0", "GNU Affero General Public License", "3"),
        ]
        for notice_text in [
            "licensed under the {name}, version {version}",
            "you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
            "Software Foundation, either version {version} of the License",
        ]
    ],
    *[
        LicenseTemplate(f"CC-{code}-4.0", notice_text)
        for code, name in [
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
        for notice_text in [
            f"Licensed under CC {code} 4.0",
            f"Creative Commons {name} 4.0 International",
        ]
    ],
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
]

# Licenses detected only by their SPDX tag, the one-line declaration that most source files use.
TAG_ONLY_LICENSES = [
    "0BSD",
    "BSL-1.0",
    "EPL-1.0",
    "EPL-2.0",
    "LGPL-2.0",
    "MPL-1.1",
    "Zlib",
]
SPDX_TAGS = [
    LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id in sorted(
        {notice.license for notice in NOTICES}.union(TAG_ONLY_LICENSES)
    )
    if not spdx_id.startswith("LicenseRef-")
]

TEMPLATES = NOTICES + SPDX_TAGS
