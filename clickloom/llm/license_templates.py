"""Text templates used to detect common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice or distinctive excerpt. Licenses in a family have near-identical wording."""

    license: str
    family: str
    text: str


# Creative Commons license terms, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The GNU licenses: SPDX identifier, title and version.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

DEFAULT_TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved."),
    LicenseTemplate(
        "Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("Apache-2.0", "Apache", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate("MIT", "MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseTemplate(
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC", "CC0 1.0 Universal"),
    *(
        LicenseTemplate(f"CC-{abbreviation}-{version}", "CC", f"{wording} {version}")
        for abbreviation, terms in _CREATIVE_COMMONS.items()
        for wording in (f"CC {abbreviation}", f"Creative Commons {terms}")
        for version in ("3.0", "4.0")
    ),
    *(
        LicenseTemplate(spdx_id, "GNU", f"{title}{publisher}, version {version}")
        for spdx_id, title, version in _GNU
        for publisher in ("", " as published by the Free Software Foundation, either")
    ),
)
