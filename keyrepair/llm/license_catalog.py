"""Phrases and templates used to detect licenses, mapped to their license labels."""

from __future__ import annotations

# License names that match wherever their words appear consecutively.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Common one-line grants and sentences from standard license notices. To avoid false matches, a
# template must differ from every other license's text by more than one word in ten.
LICENSE_TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "Unless required by applicable law or agreed to in writing, software distributed under the "
    "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
    "either express or implied": "apache",
    "Licensed under the GNU General Public License": "gpl",
    "You can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "SPDX-License-Identifier: LGPL": "lgpl",
    "GNU Affero General Public License": "agpl",
    "SPDX-License-Identifier: AGPL": "agpl",
    "GNU Free Documentation License": "gfdl",
    "Released under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "SPDX-License-Identifier: BSD": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "Subject to the terms of the Mozilla Public License": "mpl",
    "Under the terms of the Eclipse Public License": "epl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under CC BY": "cc-by",
    "Licensed under Creative Commons Attribution": "cc-by",
    "Creative Commons Attribution 4.0 International License": "cc-by",
    "Creative Commons Attribution 3.0 Unported License": "cc-by",
    "Creative Commons Attribution License": "cc-by",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC0 1.0 Universal": "cc0",
    "All rights reserved": "all-rights-reserved",
}
