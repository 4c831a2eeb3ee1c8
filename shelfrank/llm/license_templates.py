"""Text templates and exact phrases used for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Notice text that identifies the license `label`. Licenses in the same `family` have similar text."""

    label: str
    family: str
    text: str


# Maps exact phrases, matched as consecutive words, to license labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU_LICENSES = {
    "gpl-2": ("GNU General Public License", "2"),
    "gpl-3": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "3"),
    "agpl-3": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICES = (
    "under the {name}, version {version}",
    "under the terms of the {name} as published by the Free Software Foundation, either version {version}",
)

_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICES = (
    "CC {code} 4.0",
    "creativecommons.org/licenses/{code}/4.0",
    "Creative Commons {name} 4.0 International",
)

# Standard notices and the most distinctive sentences of the license texts.
TEMPLATES = (
    Template("mit", "mit", "under the MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template("apache-2", "apache", "Licensed under the Apache License, Version 2.0"),
    Template("apache-2", "apache", "www.apache.org/licenses/LICENSE-2.0"),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    Template(
        "mpl-2", "mpl", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "reserved", "All rights reserved"),
    *(
        Template(label, "gnu", notice.format(name=name, version=version))
        for label, (name, version) in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template(
            f"cc-{code.lower()}",
            "creative-commons",
            notice.format(code=code, name=name),
        )
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
        for notice in _CREATIVE_COMMONS_NOTICES
    ),
)
