SELECT forth.s, forth.p, forth.o, back.p AS q
FROM links forth JOIN links back ON back.s = forth.o AND back.o = forth.s
