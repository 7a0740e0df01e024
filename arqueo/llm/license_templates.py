"""Default license templates and phrases for ``scan_licenses``."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and its ``label``. Notices in a ``family`` are nearly identical, so only the closest labels a block."""

    label: str
    family: str
    text: str


# Maps license names to labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Opening text and common short forms of standard public license notices.
_NOTICES = {
    "apache": (
        "under the Apache License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "SPDX-License-Identifier: Apache",
    ),
    "mit": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "cc0": ("CC0 1.0 Universal",),
    "all-rights-reserved": ("All rights reserved.",),
}

TEMPLATES = (
    *(
        LicenseTemplate(label, label, text)
        for label, texts in _NOTICES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(label, "gnu", text)
        for label, variant in _GNU.items()
        for text in (
            f"GNU {variant} Public License",
            f"is free software: you can redistribute it and/or modify it under the terms of the GNU {variant} Public "
            "License as published by the Free Software Foundation",
            f"SPDX-License-Identifier: {label}",
        )
    ),
    *(
        LicenseTemplate(label, "creative-commons", text)
        for label, terms in _CREATIVE_COMMONS.items()
        for text in (f"under {label}", f"Creative Commons {terms} License")
    ),
)
