"""Find license statements in texts by ordered signature rules, in Spark expressions alone."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Label of each license, words of which one is in every match, and its name as a pattern over
# lower-case words without punctuation.
LICENSES = """
    afl-3.0        academic               academic free license( v| version)? ?3( 0)?
    agpl-3.0       affero,agpl            (gnu )?affero general public license( v| version)? ?3( 0)?
    agpl           affero,agpl            (gnu )?affero general public license|agpl
    apache-1.1     apache                 apache( software)? license( v| version)? ?1 1
    apache-2.0     apache                 apache( software)? license( v| version)? ?2( 0)?|apache 2 0
    apache         apache                 apache( software)? license
    artistic-2.0   artistic               artistic license( v| version)? ?2( 0)?
    artistic       artistic               artistic license
    beerware       beerware               beerware( license)?
    bsd-2-clause   bsd,freebsd            (bsd 2 clause|2 clause bsd|simplified bsd|freebsd)( license)?
    bsd-3-clause   bsd,freebsd            (bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( license)?
    bsd-4-clause   bsd,freebsd            (bsd 4 clause|4 clause bsd|original bsd)( license)?
    bsd            bsd,freebsd            bsd( style)? license
    bsl-1.0        boost                  boost software license( v| version)?( ?1 0)?
    busl-1.1       business               business source license( v| version)?( ?1 1)?
    cc-by          cc,commons             cc by( [1-4] [05])?|creative commons attribution( [1-4] [05])?
    cc-by-nc       cc,commons             cc by nc( [1-4] [05])?|creative commons attribution non ?commercial( [1-4] [05])?
    cc-by-nc-nd    cc,commons             cc by nc nd( [1-4] [05])?|creative commons attribution non ?commercial no ?deriv(ative)?s( [1-4] [05])?
    cc-by-nc-sa    cc,commons             cc by nc sa( [1-4] [05])?|creative commons attribution non ?commercial share ?alike( [1-4] [05])?
    cc-by-nd       cc,commons             cc by nd( [1-4] [05])?|creative commons attribution no ?deriv(ative)?s( [1-4] [05])?
    cc-by-sa       cc,commons             cc by sa( [1-4] [05])?|creative commons attribution share ?alike( [1-4] [05])?
    cc0-1.0        cc0,commons            cc0( 1 0)?|creative commons zero( 1 0)?
    cddl-1.0       common                 common development and distribution license( v| version)?( ?1 0)?
    cecill-2.1     cecill                 cecill( free software)? license( agreement)?( 2 1)?
    cpl-1.0        common                 common public license( v| version)?( ?1 0)?
    ecl-2.0        educational            educational community license( v| version)?( ?2 0)?
    epl-1.0        eclipse                eclipse public license( v| version)? ?1 0
    epl-2.0        eclipse                eclipse public license( v| version)? ?2 0
    epl            eclipse                eclipse public license
    eupl-1.2       european               european union public licen[cs]e( v| version)?( ?1 2)?
    gfdl           documentation          (gnu )?free documentation license( v| version)?( ?1 [123])?
    gpl-2.0        general,gpl            (gnu )?general public license( v| version)? ?2( 0)?|(gnu )?gpl ?(v|version)? ?2( 0)?
    gpl-3.0        general,gpl            (gnu )?general public license( v| version)? ?3( 0)?|(gnu )?gpl ?(v|version)? ?3( 0)?
    gpl            general,gpl            (gnu )?general public license|gnu gpl
    isc            isc                    isc license
    lgpl-2.1       general,lgpl           (gnu )?(lesser|library) general public license( v| version)? ?2( 1)?|(gnu )?lgpl ?(v|version)? ?2( 1)?
    lgpl-3.0       general,lgpl           (gnu )?lesser general public license( v| version)? ?3( 0)?|(gnu )?lgpl ?(v|version)? ?3( 0)?
    lgpl           general,lgpl           (gnu )?(lesser|library) general public license|gnu lgpl
    lppl-1.3c      latex                  latex project public license( v| version)?( ?1 3c)?
    mit            license                (the )?(mit|expat|x11) license
    mit-0          attribution            mit no attribution( license)?
    mpl-1.1        mozilla                mozilla public license( v| version)? ?1 1
    mpl-2.0        mozilla                mozilla public license( v| version)? ?2( 0)?
    mpl            mozilla                mozilla public license
    ms-pl          microsoft              microsoft public license
    ms-rl          microsoft              microsoft reciprocal license
    ncsa           illinois               university of illinois ncsa open source license
    odbl-1.0       database               open (data commons open )?database license( v| version)?( ?1 0)?
    odc-by-1.0     commons                open data commons attribution license( v| version)?( ?1 0)?
    ofl-1.1        font                   (sil )?open font license( v| version)?( ?1 1)?
    openssl        openssl                openssl license
    osl-3.0        open                   open software license( v| version)?( ?3 0)?
    pddl-1.0       dedication             public domain dedication and license( v| version)?( ?1 0)?
    php-3.01       php                    php license( v| version)?( ?3 01)?
    postgresql     postgresql             postgresql license
    psf-2.0        python,psf             (python software foundation|psf) license( agreement)?( v| version)?( ?2( 0)?)?
    ruby           ruby                   ruby license
    sspl-1.0       server                 server side public license( v| version)?( ?1 0)?
    unlicense      unlicense              (the )?unlicense
    upl-1.0        permissive             universal permissive license( v| version)?( ?1 0)?
    vim            vim                    vim license
    w3c            w3c                    w3c software( notice)?( and)? license
    wtfpl          wtfpl,want             do what the f ?u ?c ?k you want to public license|wtfpl
    zlib           zlib                   zlib( libpng)? license
    zpl-2.1        zope                   zope public license( v| version)?( ?2 1)?
"""
# Licenses met more rarely, and exceptions; found by their name or identifier.
RARE_LICENSES = r"""
    0bsd                 zero,0bsd        zero clause bsd( license)?|0bsd
    aal                  assurance        attribution assurance license
    apl-1.0              adaptive         adaptive public license
    apsl-2.0             apple            apple public source license
    bittorrent-1.1       bittorrent       bittorrent open source license
    blueoak-1.0.0        blue             blue oak model license
    bsd-2-clause-patent  bsd              bsd( 2 clause)? plus patent license
    bsd-3-clause-clear   bsd,clear        clear bsd license
    c-uda-1.0            computational    computational use of data agreement
    cal-1.0              cryptographic    cryptographic autonomy license
    catosl-1.1           trusted          computer associates trusted open source license
    cdla-permissive-2.0  community        community data license agreement permissive
    cdla-sharing-1.0     community        community data license agreement sharing
    cern-ohl-p-2.0       cern             cern open hardware licen[cs]e( version 2)? permissive
    cern-ohl-s-2.0       cern             cern open hardware licen[cs]e( version 2)? strongly reciprocal
    cern-ohl-w-2.0       cern             cern open hardware licen[cs]e( version 2)? weakly reciprocal
    classpath-exception-2.0 classpath     classpath exception
    cnri-python          cnri             cnri open source license agreement
    commons-clause       commons          commons clause( license condition)?
    condor-1.1           condor           condor public license
    cpal-1.0             attribution      common public attribution license
    cua-opl-1.0          cua              cua office public license
    curl                 curl             curl license
    d-fsl-1.0            deutsche         deutsche freie software lizenz
    ecos-2.0             ecos             ecos license
    efl-2.0              eiffel           eiffel forum license
    elastic-2.0          elastic          elastic license( v| version)?( ?2( 0)?)?
    entessa              entessa          entessa public license
    etalab-2.0           ouverte          licence ouverte
    eudatagrid           datagrid         eu datagrid software license
    frameworx-1.0        frameworx        frameworx open license
    fsl-1.1              functional       functional source license
    ftl                  freetype         freetype( project)? license
    gcc-exception-3.1    gcc              gcc runtime library exception
    gemma                gemma            gemma terms of use
    hippocratic-2.1      hippocratic      hippocratic license
    hpnd                 historical       historical permission notice and disclaimer
    imagemagick          imagemagick      imagemagick license
    info-zip             zip              info zip license
    intel                intel            intel open source license
    ipa                  ipa              ipa font license
    ipl-1.0              ibm              ibm public license
    lal-1.3              libre            licence art libre
    liliq-p-1.1          libre            licence libre du qu\S+bec
    llama                llama            llama( \d)* community license( agreement)?
    llvm-exception       llvm             llvm exceptions?
    lpl-1.02             lucent           lucent public license
    miros                miros            miros licen[cs]e
    motosoto             motosoto         motosoto open source license
    mulanpsl-2.0         mulan            mulan (permissive software license|psl)
    multics              multics          multics license
    nasa-1.3             nasa             nasa open source agreement
    naumen               naumen           naumen public license
    ngpl                 nethack          nethack general public license
    nokia                nokia            nokia open source license
    npl-1.1              netscape         netscape public license
    nposl-3.0            profit,nonprofit (non profit|nonprofit) open software license
    ntp                  ntp              ntp license
    o-uda-1.0            data             open use of data agreement
    oclc-2.0             oclc             oclc research public license
    ogl-uk-3.0           government       open government licen[cs]e( v| version)?( ?3( 0)?)?
    ogtsl                suite            open group test suite license
    oldap-2.8            openldap         openldap public license
    openrail             openrail         (creative ml )?openrail( m)?( license)?
    oset-pl-2.1          oset             oset public license
    parity-7.0.0         parity           parity public license
    polyform-noncommercial-1.0.0 polyform polyform noncommercial license
    polyform-small-business-1.0.0 polyform polyform small business license
    qt-gpl-exception-1.0 qt               qt company gpl exception
    rpl-1.5              reciprocal       reciprocal public license
    rpsl-1.0             realnetworks     realnetworks public source license
    rscpl                ricoh            ricoh source code public license
    shl-2.1              solderpad        solderpad hardware licen[cs]e
    sissl                industry         sun industry standards source license
    sleepycat            sleepycat        sleepycat license
    spl-1.0              sun              sun public license
    tapr-ohl-1.0         tapr             tapr open hardware license
    tcl                  tcl              tcl tk license
    unicode-3.0          unicode          unicode( inc)? license( agreement)?
    vsl-1.0              vovida           vovida software license
    watcom-1.0           watcom           (sybase )?open watcom public license
    wxwindows            wxwindows        wxwindows library licen[cs]e
    ypl-1.1              yahoo            yahoo public license
    zend-2.0             zend             zend( engine)? license
"""
# Sentences of the licenses' own texts and of the file headers they ask for, many without the name.
SENTENCES = r"""
    agpl           affero                 you should have received a copy of the gnu affero general public license
    agpl-3.0       affero                 (gnu )?affero general public license as published by the free software foundation( either)? version 3( of the license)?
    apache-1.1     apache                 this product includes software developed by the apache software foundation
    apache-2.0     hereby                 each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (copyright|patent) license
    apache-2.0     compliance             you may not use this file except in compliance with the license
    apache-2.0     basis                  on an as is basis without warranties or conditions of any kind
    artistic       copied                 the intent of this document is to state the conditions under which a package may be copied
    beerware       retain                 as long as you retain this notice you can do whatever you want with this stuff
    bison-exception-2.2 bison             you may create a larger work that contains part or all of the bison parser skeleton
    bsd            redistribution         redistribution and use in source and binary forms( with or without modification( are permitted)?)?
    bsd            warranties             this software is provided by( \S+){1,15}? as is and any express or implied warranties
    bsd            redistributions        redistributions of source code must retain the above copyright notice
    bsd            redistributions        redistributions in binary form must reproduce the above copyright notice
    bsd-3-clause   endorse                neither the names? of( \S+){1,15}? may be used to endorse or promote products
    bsd-4-clause   mentioning             all advertising materials mentioning features or use of this software must display
    bsd-4-clause   california             this product includes software developed by the university of california
    bsl-1.0        hereby                 permission is hereby granted free of charge to any person or organization obtaining a copy of the software
    bsl-1.0        merchantability        warranties of merchantability fitness for a particular purpose title and non ?infringement
    busl-1.1       licensor               the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
    cc-by-nd       material               if you remix transform or build upon the material you may not distribute the modified material
    cc-by-sa       material               if you remix transform or build upon the material you must distribute your contributions under the same license
    cc0-1.0        waived                 to the extent possible under law( \S+){1,15}? waived all copyright and related
    cc0-1.0        deed                   the person who associated a work with this deed has dedicated the work to the public domain
    cddl-1.0       contents               the contents of this file are subject to the terms of the common development and distribution license
    classpath-exception-2.0 linking       linking this library statically or dynamically with other modules is making a combined work
    elastic-2.0    hosted                 you may not provide the software to third parties as a hosted or managed service
    epl            accompanying           this program and the accompanying materials are made available under the terms of the eclipse public license
    fair           instrument             usage of the works is permitted provided that this instrument is retained with the works
    font-exception-2.0 font               if you create a document which uses this font and embed this font
    gfdl           documentation          permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
    gpl            hope                   this program is distributed in the hope that it will be useful but without any warranty
    gpl            designed               the licenses for most software( and other practical works)? are designed to take away your freedom to share and change
    gpl            received               you should have received a copy of the gnu general public license
    gpl-2.0        general                (gnu )?general public license as published by the free software foundation( either)? version 2( of the license)?
    gpl-3.0        general                (gnu )?general public license as published by the free software foundation( either)? version 3( of the license)?
    ijg            jpeg                   this software is based in part on the work of the independent jpeg group
    isc            hereby                 permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
    isc            disclaims              the software is provided as is and the author disclaims all warranties
    json           evil                   the software shall be used for good not evil
    lgpl           received               you should have received a copy of the gnu (lesser|library) general public license
    lgpl-2.1       general                (gnu )?(lesser|library) general public license as published by the free software foundation( either)? version 2( 1)?( of the license)?
    lgpl-3.0       general                (gnu )?lesser general public license as published by the free software foundation( either)? version 3( of the license)?
    libtool-exception libtool             as part of a program that is built using( gnu)? libtool
    linux-syscall-note kernel             this copyright does not cover user programs that use kernel services by normal system calls
    mit            hereby                 permission is hereby granted free of charge( to any person obtaining a copy( of this software( and associated documentation files)?)?)?
    mit            merchantability        warranties of merchantability fitness for a particular purpose and non ?infringement
    mit            substantial            the above copyright notice and this permission notice shall be included in all copies or substantial portions
    mpl-1.1        mozilla                the contents of this file are subject to the mozilla public license version 1 1
    mpl-2.0        mpl                    if a copy of the mpl was not distributed with this file
    ofl-1.1        hereby                 permission is hereby granted free of charge to any person obtaining a copy of the font software
    ofl-1.1        font                   no modified version of the font software may use the reserved font names?
    openssl        openssl                this product includes software developed by the openssl project
    openssl        cryptographic          this product includes cryptographic software written by eric young
    php-3.01       php                    this product includes php( software)? freely available from
    postgresql     hereby                 permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
    psf-2.0        psf                    psf is making python( \S+){0,4}? available to licensee on an as is basis
    sspl-1.0       functionality          if you make the functionality of the program or a modified version available to third parties as a service
    unlicense      unencumbered           this is free and unencumbered software released into the public domain
    unlicense      compile                anyone is free to copy modify publish use compile sell or distribute this software
    vim            vim                    there are no restrictions on distributing unmodified copies of vim
    wtfpl          verbatim               everyone is permitted to copy and distribute verbatim or modified copies of this license document
    x11            advertising            except as contained in this notice the name( \S+){1,15}? shall not be used in advertising
    zlib           permission             permission is granted to anyone to use this software for any purpose including commercial applications
    zlib           liable                 without any express or implied warranty in no event will the authors be held liable
    zlib           misrepresented         the origin of this software must not be misrepresented
    zlib           plainly                altered source versions must be plainly marked as such
"""
# Statements about rights that name no license.
NOTICES = r"""
    reserved       reserved               all rights reserved
    copyright      copyright              copyright( c)? (19|20)\d\d|copyright c
    public-domain  domain                 (released|placed|dedicated) (in|into|to) the public domain
    proprietary    confidential,prohibited (proprietary and confidential|unauthorized (copying|use|distribution)( of this \w+)? is( strictly)? prohibited)
"""
# Frames around a license's name with their rank; a higher rank outweighs what it contains.
FRAMES = """
    4  (licensed|released|distributed|published|available|provided|made available) under( the)?( terms of)?( the)? {name}
    4  (under|subject to) the terms( and conditions)? of( the)? {name}
    2  {name}
"""
# What follows the tag is an identifier, or several joined by "or" and "and".
IDENTIFIER = "spdx license identifier ({name}|{id})( only| or later)?|{id}(?<=spdx license identifier [a-z0-9 ]{{1,60}} (or|and) {id})"
NOTICE_RANK, NAME_RANK, IDENTIFIER_RANK, TOP_RANK = 1, 2, 3, 4
BASE_PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


PUNCTUATION = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def signature_rules() -> list[tuple[int, str, list[str], str]]:
    """Rank, label, keywords and pattern of every rule.

    Each license is found by its name, its identifier, and sentences of its text.
    """
    def lines(table: str, columns: int) -> list[list[str]]:
        return [line.split(None, columns - 1) for line in table.strip().splitlines()]

    named = [(int(rank), label, words.split(","), frame.format(name=f"({name})"))
             for label, words, name in lines(LICENSES, 3) for rank, frame in lines(FRAMES, 2)]
    tagged = [(IDENTIFIER_RANK, label, ["spdx"], IDENTIFIER.format(name=name, id=re.sub(r"[-.]", " ", label)))
              for label, _, name in lines(LICENSES, 3)]
    rare = [(NAME_RANK, label, [*words.split(","), "spdx"], f"{name}|spdx license identifier " + re.sub(r"[-.]", " ", label))
            for label, words, name in lines(RARE_LICENSES, 3)]
    sentences = [(TOP_RANK, label, words.split(","), pattern) for label, words, pattern in lines(SENTENCES, 3)]
    return named + tagged + rare + sentences + [(NOTICE_RANK, label, words.split(","), pattern) for label, words, pattern in lines(NOTICES, 3)]


def _words(text: Column) -> Column:
    """Number of words in text where each word follows one space."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def places(text: Column, pattern: Column) -> Column:
    """First word and the one after the last of each match; the pattern starts with a space."""
    between = F.transform(F.split(text, pattern, -1), _words)
    inside = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), _words)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<first: long, end: long>>)").alias("found"))

    def add(state: Column, step: Column) -> Column:
        first = state["at"] + step["between"]
        end = first + step["inside"]
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(first.alias("first"), end.alias("end")))).alias("found"))

    steps = F.zip_with(F.slice(between, 1, F.size(inside)), inside,
                       lambda b, i: F.struct(b.alias("between"), i.alias("inside")))
    return F.aggregate(steps, start, add)["found"]


def matches(text: Column) -> Column:
    """All matches of the rules whose keywords are in ``text``, before any is suppressed."""
    # One constant, parsed once; a literal for each field takes seconds to plan.
    rules = F.from_json(F.lit(json.dumps([
        {"rank": rank, "label": label, "keywords": [f" {w}" for w in words], "pattern": f" (?:{pattern})(?= )"}
        for rank, label, words, pattern in signature_rules()])),
        "array<struct<rank: int, label: string, keywords: array<string>, pattern: string>>")
    near = F.filter(rules, lambda r: F.exists(r["keywords"], lambda w: F.contains(text, w)))
    return F.flatten(F.transform(near, lambda r: F.transform(
        places(text, r["pattern"]),
        lambda p: F.struct(p["first"].alias("first"), (-p["end"]).alias("minus_end"), (-r["rank"]).alias("minus_rank"),
                           r["label"].alias("label")))))


def outweighing(found: Column) -> Column:
    """Drop matches that lie inside another match of the same or a higher rank.

    In order of their start, longest first, a match is inside an earlier one if
    it ends no later.  For each rank the farthest end so far is enough to know.
    """
    ranks = range(1, TOP_RANK + 1)
    start = F.struct(F.array(*(F.lit(-1).cast("long") for _ in ranks)).alias("ends"),
                     F.expr("cast(array() as array<struct<first: long, end: long, rank: int, label: string>>)").alias("kept"))

    def add(state: Column, m: Column) -> Column:
        end, rank = -m["minus_end"], -m["minus_rank"]
        ends = F.array(*(F.when(rank >= r, F.greatest(state["ends"][r - 1], end)).otherwise(state["ends"][r - 1]) for r in ranks))
        match = F.struct(m["first"].alias("first"), end.alias("end"), rank.alias("rank"), m["label"].alias("label"))
        return F.when(F.element_at(state["ends"], rank) >= end, state) \
            .otherwise(F.struct(ends.alias("ends"), F.concat(state["kept"], F.array(match)).alias("kept")))

    return F.aggregate(F.array_sort(found), start, add)["kept"]


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``base`` (places of each base phrase) and ``matches`` of every row.

    Null texts are empty.  Only texts with a keyword are searched by the rules.
    """
    keywords = sorted({w for _, _, words, _ in signature_rules() for w in words})
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), PUNCTUATION, " "))
    spaced = docs.select("doc_id", F.when(words != "", F.concat(F.lit(" "), words)).otherwise("").alias("words"))
    near = F.col("words").rlike(f"(?i) (?:{'|'.join(keywords)})")
    kept = spaced.select("doc_id", _words(F.col("words")).alias("n_words"), F.when(
        near, F.concat(F.translate("words", upper, upper.lower()), F.lit(" "))).alias("near"))
    base = F.map_from_arrays(F.array(*map(F.lit, BASE_PHRASES)), F.array(*(
        places(F.col("near"), F.lit(f" {phrase}(?= )")) for phrase in BASE_PHRASES.values())))
    return kept.select("doc_id", "n_words", F.when(F.col("near").isNotNull(), base).alias("base"),
                       F.when(F.col("near").isNotNull(), outweighing(matches(F.col("near")))).alias("matches"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements of every document.

    ``score`` is the highest rank found, as a share of the top rank.
    """
    found = scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    starts = F.transform(F.flatten(F.map_values("base")), lambda p: p["first"])
    base = F.map_keys(F.map_filter("base", lambda _, at: F.size(at) > 0))
    none = F.expr("cast(array() as array<string>)")
    labels = F.array_union(F.coalesce(base, none), F.coalesce(F.transform("matches", lambda m: m["label"]), none))
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size(starts), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.coalesce(base, none)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["rank"])) / TOP_RANK, F.lit(0.0)).alias("score"))
