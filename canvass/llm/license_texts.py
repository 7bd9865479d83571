"""Sentences that only one license has, as lower-case words without punctuation.

Each row holds a label, words that every such text contains, and a regular
expression for the sentence. Where texts share a sentence, the more special one comes first.
"""

from __future__ import annotations

BSD_GRANT = "redistribution and use in source and binary forms"
BSD_CONDITIONS = BSD_GRANT + " with or without modification are permitted provided that the following conditions are met"
UNDER_TERMS = "(?:(?:[^ ]+ ){0,6}terms of (?:the )?)?"
GNU_NOTICE = "licen[cs]e(?: version [0-9 ]+)? as published by the free software foundation(?: either)? version "

SENTENCES = [
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?! the software to deal with)"),
    ("boost-1.0", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", "copy of the font software",
     "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "for any purpose with or without fee",
     "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "for any purpose with or without fee",
     "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("postgresql", "without a written agreement",
     "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("hpnd", "documentation for any purpose",
     "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and without fee)? is hereby granted"),
    ("bsd-4-clause", BSD_GRANT, BSD_CONDITIONS + "(?=(?: [^ ]+){0,200}? all advertising materials mentioning features or use of this software must display)"),
    ("bsd-3-clause", BSD_GRANT, BSD_CONDITIONS + "(?=(?: [^ ]+){0,200}? may be used to endorse or promote products derived from this software)"),
    ("bsd-2-clause", BSD_GRANT, BSD_CONDITIONS),
    ("apache-2.0", "each contributor hereby grants to you a perpetual",
     "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e to reproduce prepare derivative works of"),
    ("apache-2.0", "in compliance with the license", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-1.1", "developed by the apache software foundation", "this product includes software developed by the apache software foundation"),
    *[(f"{label}-{version}", "as published by the free software foundation", f"{UNDER_TERMS}gnu {name}general public {GNU_NOTICE}{number}")
      for label, name, version, number in (
          ("agpl", "affero ", "3.0", "3"), ("lgpl", "lesser ", "3.0", "3"), ("lgpl", "lesser ", "2.1", "2 1"), ("lgpl", "library ", "2.0", "2"),
          ("gpl", "", "3.0", "3"), ("gpl", "", "2.0", "2"), ("gpl", "", "1.0", "1"))],
    ("gpl-3.0", "free copyleft license", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "free copyleft license", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-2.0", "take away your freedom", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("gfdl", "under the terms of the gnu free documentation license", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "this source code form is subject to", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "subject to the mozilla public license", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "each contributor hereby grants you a world wide", "each contributor hereby grants you a world wide royalty free non exclusive license under intellectual property rights"),
    ("epl-2.0", "accompanying materials are made available", "this program and the accompanying materials are made available under the terms of the eclipse public license(?: v)? ?2 0"),
    ("epl-1.0", "accompanying materials are made available", "this program and the accompanying materials are made available under the terms of the eclipse public license(?: v)? ?1 0"),
    ("cddl", "subject to the terms of the common development", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("zlib", "alter it and redistribute it freely",
     "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what the f", "you just do what the f[a-z]* you want to"),
    ("cc0-1.0", "has dedicated the work to the public domain", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("artistic-2.0", "a given free software package", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("artistic-1.0", "semblance of artistic control", "such that the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("python-2.0", "hereby grants licensee a nonexclusive", "psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test"),
    ("openssl", "developed by the openssl project", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("php-3.01", "redistribution and use in source", "this product includes php(?: software)? freely available from"),
    ("json", "used for good not evil", "the software shall be used for good not evil"),
    ("beerware", "buy me a beer", "if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
    ("ncsa", "deal with the software without restriction", "to deal with the software without restriction including without limitation the rights to use copy modify merge"),
]
