"""Default notice templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Notice text that identifies a license. `license` is the SPDX identifier where one exists."""

    license: str
    text: str


# Prefixes and license names that are combined into one-line notices.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)
LICENSE_NAMES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "ISC": "the ISC License",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
}

# The standard text of each license's grant or file header.
STANDARD_NOTICES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "BSD": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "GPL-2.0": """
        This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License""",
    "GPL-3.0": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License""",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "All-Rights-Reserved": "All rights reserved",
}

COMMON_TEMPLATES = (
    *(Template(license, text) for license, text in STANDARD_NOTICES.items()),
    *(
        Template(license, f"{prefix} {name}")
        for license, name in LICENSE_NAMES.items()
        for prefix in NOTICE_PREFIXES
    ),
    *(
        Template(license, f"SPDX-License-Identifier: {license}")
        for license in LICENSE_NAMES
    ),
)
