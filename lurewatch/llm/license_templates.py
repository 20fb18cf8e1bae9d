"""Templates for detecting license names and standard license notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference license text and the `label` to assign to matching blocks.

    A block matches if it contains at least a `threshold` fraction of the template's distinct words.
    A `verbatim` template requires an exact phrase match. Templates in the same `family` differ by
    only a few words, so a block gets the label of the best match.
    """

    label: str
    text: str
    threshold: float = 0.8
    family: str | None = None
    verbatim: bool = False

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold lies above 0 and is at most 1")


def phrase_template(label: str, text: str) -> Template:
    """Create a template that requires an exact phrase match."""
    return Template(label, text, threshold=1, verbatim=True)


# License names, matched anywhere in a text.
NAME_TEMPLATES = (
    phrase_template("mit", "mit license"),
    phrase_template("apache", "apache license"),
    phrase_template("gpl", "general public license"),
)

# GNU license names keyed by label, and their shared notice.
_GNU_NAMES = {"gpl": "GNU", "lgpl": "GNU Lesser", "agpl": "GNU Affero"}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} General "
    "Public License as published by the Free Software Foundation"
)

# Creative Commons license names keyed by label.
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# The opening words of the standard notices. Short templates require every word to match.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        1,
    ),
    *(
        Template(code, _GNU_NOTICE.format(name), family="gnu")
        for code, name in _GNU_NAMES.items()
    ),
    *(
        Template(code, f"Licensed under {code}", 1, "commons")
        for code in _CREATIVE_COMMONS_NAMES
    ),
    *(
        Template(code, f"Creative Commons {name} License", 1, "commons")
        for code, name in _CREATIVE_COMMONS_NAMES.items()
    ),
    Template("cc0", "CC0 1.0 Universal", 1),
    Template("all-rights-reserved", "All rights reserved", 1),
)

STANDARD_TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
