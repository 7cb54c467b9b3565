"""Phrases that name a licence, and notices that licences are granted with."""

#: Phrase and label; a phrase counts wherever its words stand consecutively.
PHRASES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]

#: Notice, label and the share of its word pairs that a document must hold. The wording is that of the
#: licences' own texts and recommended notices; notices that differ in a word only must match in full.
NOTICES = [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files, to deal in the Software without restriction", "mit", 0.8),
    ("Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
     "the License", "apache", 0.8),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation", "gpl", 0.8),
    ("under the terms of the GNU Lesser General Public License", "lgpl", 0.8),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met", "bsd", 0.8),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl", 0.8),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted", "isc", 0.8),
    ("This is free and unencumbered software released into the public domain", "unlicense", 0.8),
    ("Licensed under CC BY 4.0", "cc-by", 1.0),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa", 1.0),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc", 1.0),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by", 1.0),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa", 1.0),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     "cc-by-nc", 1.0),
]
