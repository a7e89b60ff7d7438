"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text to match. `min_score` is the required fraction of words; 1 means exact match."""

    name: str
    label: str
    text: str
    min_score: float = 1.0


# Key phrases that indicate usage terms regardless of where they appear in a document.
KEY_PHRASE_TEMPLATES = (
    LicenseTemplate("cc-by-phrase", "cc-by", "CC BY"),
    LicenseTemplate("gpl-phrase", "gpl", "General Public License"),
    LicenseTemplate("reserved-phrase", "reserved", "All rights reserved"),
)

# Short license names.
NAME_TEMPLATES = (
    LicenseTemplate("agpl-name", "agpl", "Affero General Public License"),
    LicenseTemplate("apache-name", "apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache-short-name", "apache-2.0", "Apache License 2.0"),
    LicenseTemplate("bsd-name", "bsd", "BSD License"),
    LicenseTemplate("cc-by-name", "cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc-name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd-name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa-name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0-name", "cc0", "CC0 1.0"),
    LicenseTemplate("lgpl-name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("mit-name", "mit", "MIT License"),
    LicenseTemplate("mpl-name", "mpl", "Mozilla Public License"),
)

# Standard license notices. These are often edited when copied, so they use fuzzy matching.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "apache-notice",
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    LicenseTemplate(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        0.7,
    ),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
        0.7,
    ),
    LicenseTemplate(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        0.7,
    ),
    LicenseTemplate(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        0.7,
    ),
    LicenseTemplate(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        0.7,
    ),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by "
        "any means.",
        0.7,
    ),
)

TEMPLATES = KEY_PHRASE_TEMPLATES + NAME_TEMPLATES + NOTICE_TEMPLATES
