"""Licence notice text used to build the classifier's training examples and templates."""

# Names used for each licence family in notices.
LICENCE_NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD 3-Clause", "BSD-style license"],
    "ISC": ["ISC License"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL-3.0", "GPLv3"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPLv3"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0", "CC BY license"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "public-domain": ["CC0 1.0", "Creative Commons Zero"],
}

# Licence grant statements, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}, Version 2.0.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}, version 3.",
    "This project is available under the {}; see the LICENSE file for details.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "Use of this source code is governed by a {}.",
    "Copyright 2020 the authors. Published under a {} license.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Boilerplate clauses that identify a licence family without naming it.
CLAUSES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": ["you may not use this file except in compliance with the License"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose"
    ],
    "MPL": ["If a copy of the MPL was not distributed with this file"],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ],
}

# Hard negatives: names and sentences that only resemble a known licence.
NEGATIVE_NAMES = [
    "Example Public License",
    "Community Software License",
    "General Terms of Use",
    "supervision of the court",
    "same conditions",
]
NEGATIVE_MENTIONS = [
    "She studied at MIT before she got her driving license.",
    "The Apache helicopter was sold under an export license.",
    "The general public was not admitted to the House of Commons.",
    "The gnu is a creative animal, by any attribution.",
    "All seats are reserved, and the rights of passengers are listed below.",
    "Permission to enter is granted to any person free of charge.",
    "Please cc me by Monday with version 2.0 of this file.",
]
