"""Standard notice text for common public licences."""

# Phrases that explicitly name a licence, mapped to licence labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Excerpts from standard licence notices, mapped to licence labels.
TEMPLATES = {
    "Licensed under the GNU Affero General Public License, version 3.": "agpl-3",
    "All rights reserved.": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met": "bsd",
    "Licensed under CC BY 4.0.": "cc-by",
    "Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "Licensed under the GNU General Public License, version 2.": "gpl-2",
    "Licensed under the GNU General Public License, version 3.": "gpl-3",
    "Licensed under the GNU Lesser General Public License, version 3.": "lgpl-3",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    " software and associated documentation files": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "This is free and unencumbered software released into the public domain.": "unlicense",
}
