"""Default templates for the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice text, with its license identifier and category (``terms``)."""

    license: str
    terms: str
    text: str


def _build_gnu_notices(name: str, version: str) -> tuple[str, ...]:
    return (
        f"{name}, version {version}",
        f"{name} v{version}",
        f"you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version",
    )


def _build_creative_commons_notices(code: str, name: str) -> tuple[str, ...]:
    return (
        f"CC {code} 4.0",
        f"Creative Commons {name} 4.0",
        f"creativecommons.org/licenses/{code}/4.0",
    )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Maps (SPDX identifier, license category) to the names, notices and opening paragraphs used to
# apply each public license to a work.
_LICENSE_TEXTS = {
    ("MIT", "permissive"): (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "apache.org/licenses/LICENSE-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", "permissive"): ("BSD 2-Clause License", _BSD_CONDITIONS),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause License",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    ("ISC", "permissive"): (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    ("GPL-2.0", "copyleft"): _build_gnu_notices("GNU General Public License", "2"),
    ("GPL-3.0", "copyleft"): _build_gnu_notices("GNU General Public License", "3"),
    ("LGPL-2.1", "copyleft"): _build_gnu_notices(
        "GNU Lesser General Public License", "2.1"
    ),
    ("LGPL-3.0", "copyleft"): _build_gnu_notices(
        "GNU Lesser General Public License", "3"
    ),
    ("AGPL-3.0", "copyleft"): _build_gnu_notices(
        "GNU Affero General Public License", "3"
    ),
    ("CC-BY-4.0", "permissive"): _build_creative_commons_notices("BY", "Attribution"),
    ("CC-BY-SA-4.0", "copyleft"): _build_creative_commons_notices(
        "BY-SA", "Attribution-ShareAlike"
    ),
    ("CC-BY-ND-4.0", "restricted"): _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    ("CC-BY-NC-4.0", "restricted"): _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    ("CC-BY-NC-SA-4.0", "restricted"): _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    ("CC-BY-NC-ND-4.0", "restricted"): _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    ("CC0-1.0", "public domain"): (
        "CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    ("Unlicense", "public domain"): (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES = (
    *(
        LicenseTemplate(*license_info, text)
        for license_info, texts in _LICENSE_TEXTS.items()
        for text in texts
    ),
    *(
        LicenseTemplate(name, terms, f"SPDX-License-Identifier: {name}")
        for name, terms in _LICENSE_TEXTS
    ),
    LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved"),
)
