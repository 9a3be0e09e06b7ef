"""Phrases and notices by which licenses are recognised, as (label, wording)."""

# Wordings that name a license by themselves, word for word.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Wordings that are often changed a little: one-line statements and the notices that licenses ask for.
NOTICES = (
    ("agpl-3", "licensed under the GNU Affero General Public License version 3"),
    ("agpl-3", "redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
               "Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                 "http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl-2", "licensed under the GNU General Public License version 2"),
    ("gpl-2", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
              "Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("gpl-3", "licensed under the GNU General Public License version 3"),
    ("gpl-3", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
              "Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl-3", "licensed under the GNU Lesser General Public License version 3"),
    ("lgpl-3", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
               "Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
            "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
