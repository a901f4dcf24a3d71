"""The names and standard notices of common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. Names require an exact match; notices allow fuzzy matches."""

    label: str
    text: str
    is_notice: bool = False
    is_base: bool = False


# Reports count every occurrence of these names.
BASE_NAMES = (
    LicenseTemplate("mit", "MIT License", is_base=True),
    LicenseTemplate("apache", "Apache License", is_base=True),
    LicenseTemplate("gpl", "General Public License", is_base=True),
)

# Additional names, abbreviations and SPDX tags.
OTHER_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("bsd-2-clause", "BSD 2-Clause"),
    LicenseTemplate("bsd-3-clause", "BSD 3-Clause"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    *(
        LicenseTemplate(f"cc-{terms}", f"CC {terms} {version}")
        for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {0} as published by the Free Software Foundation, either version 3 of the License, or "
    "(at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# The standard permission notices that each license asks authors to include in their work.
NOTICES = tuple(
    LicenseTemplate(label, text, is_notice=True)
    for label, text in {
        "agpl": _GNU_NOTICE.format("Affero General Public License"),
        "apache": (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License. You may obtain a copy of the License at"
        ),
        "bsd-2-clause": _BSD_CONDITIONS,
        "bsd-3-clause": (
            f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
            "contributors may be used to endorse or promote products derived from this software "
            "without specific prior written permission."
        ),
        "gpl": _GNU_NOTICE.format("General Public License"),
        "isc": (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."
        ),
        "lgpl": _GNU_NOTICE.format("Lesser General Public License"),
        "mit": (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"
        ),
        "mpl": (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
            "If a copy of the MPL was not distributed with this file, You can obtain one at"
        ),
        "unlicense": (
            "This is free and unencumbered software released into the public domain. Anyone is "
            "free to copy, modify, publish, use, compile, sell, or distribute this software, "
            "either in source code form or as a compiled binary, for any purpose, commercial or "
            "non-commercial, and by any means."
        ),
    }.items()
)

TEMPLATES = BASE_NAMES + OTHER_NAMES + NOTICES
