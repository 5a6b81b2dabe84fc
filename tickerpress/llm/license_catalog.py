"""Reference data for license detection: names and standard wording per license family, plus negative examples."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A family's ``names`` for use in sentence templates, SPDX ``identifiers`` and standalone notice ``wording``.

    ``phrases`` are too common to identify a notice on their own, but can confirm a match.
    """

    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    wording: tuple[str, ...] = ()
    phrases: tuple[str, ...] = ()


def _build_gnu_family(title: str, acronym: str, *versions: str) -> LicenseFamily:
    return LicenseFamily(
        names=(
            f"the GNU {title}",
            f"the GNU {acronym}",
            f"the {acronym}",
            *(f"the GNU {title}, version {version}" for version in versions),
            *(f"{acronym}v{version}" for version in versions),
        ),
        identifiers=tuple(
            f"{acronym}-{float(version)}{suffix}"
            for version in versions
            for suffix in ("", "-or-later")
        ),
        wording=(
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {title} as published by the Free Software Foundation",
        ),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    return LicenseFamily(
        names=tuple(
            name
            for code, title in variants
            for name in (
                f"CC {code}",
                f"CC {code} 3.0",
                f"CC {code} 4.0",
                f"Creative Commons {title}",
                f"a Creative Commons {title} 3.0 Unported License",
                f"a Creative Commons {title} 4.0 International License",
            )
        ),
        identifiers=tuple(f"CC-{code}-4.0" for code, _ in variants),
        wording=tuple(
            f"https://creativecommons.org/licenses/{code.lower()}/4.0/"
            for code, _ in variants
        ),
    )


FAMILIES = {
    "mit": LicenseFamily(
        names=("the MIT License", "the Expat License", "the MIT open source license"),
        identifiers=("MIT",),
        wording=(
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
            "MIT licensed",
        ),
    ),
    "apache": LicenseFamily(
        names=(
            "the Apache License",
            "the Apache License, Version 2.0",
            "Apache 2.0",
            "the Apache Software License",
        ),
        identifiers=("Apache-2.0",),
        wording=(
            "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
            "http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "bsd": LicenseFamily(
        names=(
            "the BSD License",
            "the BSD 2-Clause License",
            "the BSD 3-Clause License",
            "a BSD-style license",
        ),
        identifiers=("BSD-2-Clause", "BSD-3-Clause"),
        wording=(
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "mpl": LicenseFamily(
        names=(
            "the Mozilla Public License",
            "the Mozilla Public License, version 2.0",
            "MPL 2.0",
        ),
        identifiers=("MPL-2.0",),
        wording=(
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "gpl": _build_gnu_family("General Public License", "GPL", "2", "3"),
    "lgpl": _build_gnu_family("Lesser General Public License", "LGPL", "2.1", "3"),
    "agpl": _build_gnu_family("Affero General Public License", "AGPL", "3"),
    "cc-by": _build_creative_commons_family(("BY", "Attribution")),
    "cc-by-sa": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "cc-by-nd": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "cc-by-nc": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        names=("CC0", "CC0 1.0 Universal", "the Unlicense", "Creative Commons Zero"),
        identifiers=("CC0-1.0", "Unlicense"),
        wording=(
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
        phrases=("public domain",),
    ),
    "proprietary": LicenseFamily(
        wording=(
            "All rights reserved.",
            "Copyright (c) 2020. All rights reserved.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "Proprietary and confidential.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
        ),
    ),
}

# Licenses outside the families above, used to train and test the classifier on unknown licenses.
UNLISTED_LICENSES = LicenseFamily(
    names=(
        "the Academic Free License",
        "the Artistic License 2.0",
        "the Boost Software License, Version 1.0",
        "the Business Source License",
        "the Common Development and Distribution License",
        "the Eclipse Public License, version 2.0",
        "the Educational Community License, Version 2.0",
        "the European Union Public Licence",
        "the GNU Free Documentation License",
        "the ISC License",
        "the LaTeX Project Public License",
        "the Microsoft Public License",
        "the Open Database License",
        "the Open Government Licence, version 3",
        "the Open Software License 3.0",
        "the PostgreSQL License",
        "the Python Software Foundation License",
        "the Server Side Public License",
        "the SIL Open Font License",
        "the zlib License",
    ),
    identifiers=(
        "Artistic-2.0",
        "BSL-1.0",
        "EPL-2.0",
        "EUPL-1.2",
        "ISC",
        "ODbL-1.0",
        "OFL-1.1",
        "Zlib",
    ),
)

# Sentence templates for license names, and tag templates for SPDX identifiers.
NAME_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}. See the LICENSE file for details.",
    "Published under the terms of {}.",
    "This work is licensed under {}.",
    "This software is made available under {}.",
    "This article is distributed under the terms and conditions of {}.",
    "Text is available under {}; additional terms may apply.",
    "Except where otherwise noted, content on this site is licensed under {}.",
    "Use of this source code is governed by {}.",
    "Copyright (c) 2020 the authors. All rights reserved. Provided under {}.",
)
IDENTIFIER_TEMPLATES = ("SPDX-License-Identifier: {}", "License: {}")

# Synthetic hard negatives: sentences that share vocabulary with license notices but are not notices.
NEGATIVE_EXAMPLES = (
    "She renewed her driving license at the town hall.",
    "He studied physics at MIT and later taught there.",
    "The restaurant is licensed to sell wine and beer.",
    "The museum is open to the general public on Sundays.",
    "An Apache helicopter was seen over the valley.",
    "The Apache web server reads this file when it starts.",
    "The gnu is a large antelope of the open plains.",
    "The prisoners were released under the terms of the treaty.",
    "All seats are reserved for members of the foundation.",
    "The court ruled that these rights apply to all citizens.",
    "Version 2.0 of the software was released in March.",
    "The House of Commons debated funding for creative work.",
    "Copyright law has changed little in the following years.",
    "Food was distributed free of charge to any person in need.",
    "The regulator suspended the bank's license under new rules.",
    "This work is published in an international journal.",
    "You may obtain a copy of the report at the front desk.",
    "The source code is available on request from the authors.",
    "The facts of the case have long been a matter of public record.",
    "Licensed electricians must follow the terms of the building code.",
    "Wir fahren mit dem Zug und kommen mit der Familie.",
    "Permission to build was granted under strict conditions.",
    "The domain name is registered to a public university.",
    "Please cc the project office on all written documentation.",
    "The bill was sponsored by ND and NC senators.",
)
