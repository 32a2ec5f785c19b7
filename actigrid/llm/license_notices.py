"""Templates for license detection: notices, SPDX tags and full license texts."""

from importlib.resources import files

# Common one-line notices and opening phrases of the license texts, keyed by SPDX identifier.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Distributed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0, January 2004",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    "GPL-2.0": (
        "GNU General Public License, version 2.",
        "GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3.",
        "GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ),
    "LGPL": ("GNU Lesser General Public License",),
    "AGPL-3.0": ("GNU Affero General Public License",),
    "GFDL": ("GNU Free Documentation License",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "All-Rights-Reserved": ("All rights reserved.",),
}

# Stems of the files in license_texts that contain each license's full text, one per version.
_LICENSE_FILES = {
    "MIT": ("MIT",),
    "Apache-2.0": ("Apache-2.0",),
    "BSD-2-Clause": ("BSD-2-Clause",),
    "BSD-3-Clause": ("BSD-3-Clause",),
    "ISC": ("ISC",),
    "GPL-2.0": ("GPL-2.0",),
    "GPL-3.0": ("GPL-3.0",),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "GFDL": ("GFDL-1.3",),
    "MPL-2.0": ("MPL-2.0",),
    "CC0-1.0": ("CC0-1.0",),
}
_LICENSE_DIR = files(__package__) / "license_texts"
LICENSE_TEXTS = {
    name: tuple(
        (_LICENSE_DIR / f"{stem}.txt").read_text(encoding="utf-8") for stem in stems
    )
    for name, stems in _LICENSE_FILES.items()
}
# Tags also match with a suffix such as "-or-later". A license family's tag matches any version.
SPDX_TAGS = {
    name: (f"SPDX-License-Identifier: {name}",)
    for name in NOTICES
    if name != "All-Rights-Reserved"
}
LICENSE_TEMPLATES = {
    name: (*NOTICES[name], *SPDX_TAGS.get(name, ()), *LICENSE_TEXTS.get(name, ()))
    for name in NOTICES
}
