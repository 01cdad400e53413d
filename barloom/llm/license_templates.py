"""Standard license notice templates, keyed by SPDX identifier."""

# License names as they appear after "licensed under ..." or "released under ...".
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# Title and version of the GNU licenses.
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Abbreviation and full name of the Creative Commons licenses.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Each version's jurisdiction-neutral edition name and its spelling of "NoDerivatives".
_CC_VERSIONS = {
    "3.0": ("Unported", "NoDerivs"),
    "4.0": ("International", "NoDerivatives"),
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

# The grants and file headers that the licenses themselves prescribe.
_NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return ``(license, template_text)`` pairs for each license's notice, names and SPDX tag."""
    notices = dict(_NOTICES)
    names = dict(_LICENSE_NAMES)
    for spdx_id, (title, version) in _GNU_LICENSES.items():
        names[spdx_id] = [f"the GNU {title} Public License, version {version}"]
        notices[spdx_id] = (
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {title} Public License as published by the Free Software Foundation, either "
            f"version {version} of the License"
        )
    for version, (edition, no_derivatives) in _CC_VERSIONS.items():
        for abbreviation, full_name in _CC_LICENSES.items():
            terms = full_name.replace("NoDerivatives", no_derivatives)
            names[f"CC-{abbreviation}-{version}"] = [
                f"CC {abbreviation} {version}",
                f"a Creative Commons {terms} {version} {edition} License",
                f"the Creative Commons {terms} {version} {edition} License",
            ]
    tags = [tag for tag in {**names, **notices} if not tag.startswith("LicenseRef-")]
    return [
        *notices.items(),
        *((spdx_id, f"under {name}") for spdx_id in names for name in names[spdx_id]),
        *((tag, f"SPDX-License-Identifier: {tag}") for tag in tags),
    ]
