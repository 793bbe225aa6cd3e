"""Templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. ``license`` is the SPDX identifier."""

    license: str
    category: str
    text: str


_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

# Creative Commons license terms as (abbreviation, full name, reuse category).
_CREATIVE_COMMONS_TERMS = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "noncommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"),
]

TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate("MIT", "permissive", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "permissive", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("CC0-1.0", "public-domain", "CC0 1.0 Universal"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved"
    ),
    *(
        LicenseTemplate(spdx_id, "copyleft", notice)
        for spdx_id, name, version in _GNU_LICENSES
        for notice in (
            f"licensed under the {name}, version {version}",
            f"the terms of the {name} as published by the Free Software Foundation, either version {version} of",
        )
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-4.0", category, notice)
        for abbreviation, full_name, category in _CREATIVE_COMMONS_TERMS
        for notice in (f"CC {abbreviation} 4.0", f"Creative Commons {full_name} 4.0")
    ),
)
