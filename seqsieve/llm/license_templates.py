"""Labelled phrases and templates for detecting public licences."""

# Phrases that must match as an exact sequence of words.
PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

# Names, identifiers and standard notices, matched when most of their bigrams occur in one window.
TEMPLATES = (
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("agpl-3", "SPDX-License-Identifier: AGPL-3.0"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Apache License, Version 2.0"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    (
        "apache-2",
        "You may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "CC BY 3.0"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc-nd", "CC BY-NC-ND"),
    ("cc-by-nc-sa", "CC BY-NC-SA"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    (
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
    ),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    (
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
    ),
    (
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation; either version 2.1 of the License",
    ),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("mpl-2", "Mozilla Public License, v. 2.0"),
    ("mpl-2", "Mozilla Public License, version 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
