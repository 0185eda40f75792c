"""Text templates for common license notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license notice. ``license`` is the SPDX identifier."""

    license: str
    text: str


# License names and prefixes that are combined into one-line notices.
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "ISC": "the ISC License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0",
    **{
        f"CC-{terms}-4.0": f"CC {terms} 4.0"
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Standard license headers and grant clauses.
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": (
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU.format("General", 2),
    "GPL-3.0": _GNU.format("General", 3),
    "LGPL-3.0": _GNU.format("Lesser General", 3),
    "AGPL-3.0": _GNU.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(LicenseTemplate(spdx_id, text) for spdx_id, text in _GRANTS.items()),
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}.")
        for spdx_id, name in _LICENSE_NAMES.items()
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
)

# Words that mark a passage as a candidate; every template must contain at least one. Long templates have several
# spread throughout, so a notice is still detected if some of them are changed.
TRIGGER_WORDS = tuple(
    "license licensed released distributed reserved permission redistribute redistribution redistributions granted "
    "documentation modify modification furnished copyright disclaimer endorse compliance foundation subject "
    "unencumbered domain mozilla apache gnu bsd".split()
)
# Words that negate a notice or distinguish between licenses. A match is rejected if any is added or missing.
NEGATIONS = frozenset({"not", "no", "never", "neither", "nor"})
LICENSE_NAME_WORDS = frozenset(
    "mit apache bsd isc mozilla mpl gnu gpl lgpl agpl lesser affero cc cc0 sa nd nc reserved unencumbered".split()
)
