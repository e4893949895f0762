"""Templates for license detection: standard notices and distinctive paragraphs, keyed by SPDX identifier."""

_GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)

_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)

# Clauses shared by many licenses, each mapped to the base license that must also match for it to identify a license.
ADDED_CLAUSES = {_NO_ENDORSEMENT: "BSD-2-Clause"}

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _gnu_templates(
    name: str, short_name: str, version: str, work: str = "program"
) -> tuple[str, ...]:
    return (
        _GNU_NOTICE.format(work=work, name=name, version=version),
        f"This work is licensed under the {name}, version {version}.",
        f"{name} Version {version}",
        f"Licensed under the {short_name} v{version}.",
    )


def _creative_commons_templates(short_name: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short_name} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


_LICENSE_TEXTS = {
    "AGPL-3.0": _gnu_templates("GNU Affero General Public License", "AGPL", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", _NO_ENDORSEMENT),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "CC0 1.0 Universal",
    ),
    "GPL-2.0": _gnu_templates("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "GPL", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": _gnu_templates(
        "GNU Library General Public License", "LGPL", "2", "library"
    ),
    "LGPL-2.1": _gnu_templates(
        "GNU Lesser General Public License", "LGPL", "2.1", "library"
    ),
    "LGPL-3.0": _gnu_templates(
        "GNU Lesser General Public License", "LGPL", "3", "library"
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES = {
    name: (*texts, f"SPDX-License-Identifier: {name}")
    for name, texts in _LICENSE_TEXTS.items()
} | {RIGHTS_RESERVED: ("All rights reserved.", "Copyright (c). All rights reserved.")}
