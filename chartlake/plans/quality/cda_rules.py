"""The classes, data types and narrative elements of HL7 CDA Release 2, and common templates.

The standard's schema files are not distributed with this library, so its rules are restated here.
Each type lists its child elements in schema order, and its ``@attributes``. A member's suffix sets
its cardinality: none for exactly one, ``?`` for at most one, ``*`` for zero or more and ``+`` for
one or more. ``|`` separates alternatives. ``name:Type`` sets a child's type, which defaults to its
entry in ``DEFAULT_ELEMENT_TYPES``, then to the type with the same name as the child.
``@name=pattern`` restricts an attribute's values, overriding ``DEFAULT_ATTRIBUTE_PATTERNS``.
``#text*`` allows text content.
"""

# Type name of the document node, the parent of the root element.
DOCUMENT_ROOT = "/"

_UID_PATTERN = (
    r"[0-2](\.(0|[1-9][0-9]*))*+"
    "|[0-9a-zA-Z]{8}(-[0-9a-zA-Z]{4}){3}-[0-9a-zA-Z]{12}"
    "|[A-Za-z][A-Za-z0-9-]*"
)
_TIME_PATTERN = r"[0-9]{1,8}|([0-9]{9,14}|[0-9]{14}\.[0-9]+)([+-][0-9]{1,4})?"
_REAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_BOOLEAN_PATTERN = "true|false"

DEFAULT_ATTRIBUTE_PATTERNS = {
    "nullFlavor": "NI|NA|MSK|OTH|NINF|PINF|UNK|ASKU|NAV|NASK|TRC|NP",
    "root codeSystem": _UID_PATTERN,
    "code unit classCode typeCode mediaType language ID IDREF": r"\S+",
    "moodCode": r"EVN|INT|APT|ARQ|DEF|GOL|PRMS|PRP|RQO|SLOT|OPT|PERM|PERMRQ|EVN\.CRT",
    "negationInd inversionInd contextConductionInd inclusive inverted": _BOOLEAN_PATTERN,
    "institutionSpecified displayable isNotOrdered unsorted": _BOOLEAN_PATTERN,
    "contextControlCode": "OP",
    "determinerCode": "INSTANCE",
    "representation": "B64|TXT",
    "operator": "A|E|H|I|P",
}

DEFAULT_ELEMENT_TYPES = {
    "II": "id setId templateId",
    "CS": "realmCode languageCode signatureCode",
    "CD": """
        code functionCode confidentialityCode maritalStatusCode religiousAffiliationCode raceCode
        ethnicGroupCode administrativeGenderCode standardIndustryClassCode priorityCode methodCode
        interpretationCode targetSiteCode approachSiteCode routeCode administrationUnitCode
        awarenessCode dischargeDispositionCode modeCode proficiencyLevelCode translation""",
    "ED": "text originalText desc thumbnail",
    "ST": "title derivationExpr lotNumberText",
    "SC": "manufacturerModelName softwareName",
    "BL": "seperatableInd preferenceInd",
    "INT": "versionNumber sequenceNumber",
    "TS": "birthTime copyTime",
    "IVL_TS": "effectiveTime time validTime useablePeriod",
    "IVL_PQ": "doseQuantity rateQuantity",
    "IVL_INT": "repeatNumber",
    "AD": "addr",
    "TEL": "telecom",
    "EN": "name",
    "Person": "assignedPerson associatedPerson guardianPerson maintainingPerson relatedPerson",
    "Organization": """
        representedOrganization providerOrganization manufacturerOrganization scopingOrganization
        guardianOrganization receivedOrganization serviceProviderOrganization wholeOrganization""",
}

_ANY_MEMBERS = "@nullFlavor?"
_CODED_MEMBERS = f"{_ANY_MEMBERS} @code? @codeSystem? @codeSystemName? @codeSystemVersion? @displayName?"
_STRING_MEMBERS = f"{_ANY_MEMBERS} #text* @representation? @mediaType? @language?"
_QUANTITY_TYPES = {
    "TS": f"{_ANY_MEMBERS} @value?={_TIME_PATTERN}",
    "INT": f"{_ANY_MEMBERS} @value?=[+-]?[0-9]+",
    "REAL": f"{_ANY_MEMBERS} @value?={_REAL_PATTERN}",
    "MO": f"{_ANY_MEMBERS} @value?={_REAL_PATTERN} @currency?",
    "PQ": f"{_ANY_MEMBERS} @value?={_REAL_PATTERN} @unit? translation*:PQR",
}
_ADDRESS_PARTS = """
    delimiter country state county city postalCode streetAddressLine houseNumber
    houseNumberNumeric direction streetName streetNameBase streetNameType additionalLocator unitID
    unitType careOf censusTract deliveryAddressLine deliveryInstallationType
    deliveryInstallationArea deliveryInstallationQualifier deliveryMode deliveryModeIdentifier
    buildingNumberSuffix postBox precinct""".split()

DATA_TYPES = {
    "BL": f"{_ANY_MEMBERS} @value?={_BOOLEAN_PATTERN}",
    "II": f"{_ANY_MEMBERS} @root? @extension? @assigningAuthorityName? @displayable?",
    "CS": f"{_ANY_MEMBERS} @code?",
    "CD CE CV CO": f"{_CODED_MEMBERS} originalText? qualifier*:CR translation*",
    "CR": f"{_ANY_MEMBERS} @inverted? name?:CD value?:CD",
    "PQR": f"{_CODED_MEMBERS} @value?={_REAL_PATTERN} originalText?",
    "ST": _STRING_MEMBERS,
    "SC": f"{_STRING_MEMBERS} {_CODED_MEMBERS}",
    "ED": f"""
        {_STRING_MEMBERS} @compression? @integrityCheck? @integrityCheckAlgorithm? reference?:TEL
        thumbnail?""",
    "TEL URL": f"{_ANY_MEMBERS} @value? @use? useablePeriod*",
    "AD": f"{_ANY_MEMBERS} #text* @use? @isNotOrdered? {'|'.join(_ADDRESS_PARTS)}*:ADXP useablePeriod*",
    "ADXP": f"{_STRING_MEMBERS} @partType?",
    "EN PN ON TN": f"{_ANY_MEMBERS} #text* @use? delimiter|family|given|prefix|suffix*:ENXP validTime?",
    "ENXP": f"{_STRING_MEMBERS} @partType? @qualifier?",
    **_QUANTITY_TYPES,
    **{
        f"IVXB_{name}": f"{members} @inclusive?"
        for name, members in _QUANTITY_TYPES.items()
    },
    **{f"IVL_{name} SXCM_{name}": f"""
            {members} @operator? low?:IVXB_{name} center?:{name} width?:{name.replace("TS", "PQ")}
            high?:IVXB_{name}""" for name, members in _QUANTITY_TYPES.items()},
    "PIVL_TS": f"""
        {_QUANTITY_TYPES["TS"]} @operator? @alignment? @institutionSpecified? phase?:IVL_TS
        period?:PQ""",
    "EIVL_TS": f"{_QUANTITY_TYPES['TS']} @operator? event?:CD offset?:IVL_PQ",
    "SXPR_TS": f"{_QUANTITY_TYPES['TS']} @operator? comp+:IVL_TS",
    "RTO RTO_QTY_QTY RTO_PQ_PQ RTO_MO_PQ": f"{_ANY_MEMBERS} numerator?:PQ denominator?:PQ",
}

_STYLE_ATTRIBUTES = "@ID? @language? @styleCode?"
_ALIGNMENT_ATTRIBUTES = f"{_STYLE_ATTRIBUTES} @align?=left|center|right|justify|char @char? @charoff? @valign?"
_INLINE_ELEMENTS = "content|linkHtml|sub|sup|br|footnote|footnoteRef|renderMultiMedia"

NARRATIVE_TYPES = {
    "Narrative": f"{_STYLE_ATTRIBUTES} @mediaType? #text* {_INLINE_ELEMENTS}|paragraph|list|table*",
    "content": f"{_STYLE_ATTRIBUTES} @revised?=insert|delete #text* {_INLINE_ELEMENTS}*",
    "linkHtml": f"{_STYLE_ATTRIBUTES} @name? @href? @rel? @rev? @title? #text* footnote|footnoteRef*",
    "sub sup": "#text*",
    "br": "",
    "footnote": f"""
        {_STYLE_ATTRIBUTES} #text* content|linkHtml|sub|sup|br|renderMultiMedia|paragraph|list|table*""",
    "footnoteRef": f"{_STYLE_ATTRIBUTES} @IDREF",
    "renderMultiMedia": f"{_STYLE_ATTRIBUTES} @referencedObject caption?",
    "paragraph": f"{_STYLE_ATTRIBUTES} #text* caption? {_INLINE_ELEMENTS}*",
    "list": f"{_STYLE_ATTRIBUTES} @listType?=ordered|unordered caption? item+",
    "item": f"{_STYLE_ATTRIBUTES} #text* caption? {_INLINE_ELEMENTS}|paragraph|list|table*",
    "caption": f"{_STYLE_ATTRIBUTES} #text* linkHtml|sub|sup|footnote|footnoteRef*",
    "table": f"""
        {_STYLE_ATTRIBUTES} @summary? @width? @border? @frame? @rules? @cellspacing? @cellpadding? caption?
        col|colgroup* thead? tfoot? tbody+""",
    "col": f"{_ALIGNMENT_ATTRIBUTES} @span? @width?",
    "colgroup": f"{_ALIGNMENT_ATTRIBUTES} @span? @width? col*",
    "thead tfoot tbody": f"{_ALIGNMENT_ATTRIBUTES} tr+",
    "tr": f"{_ALIGNMENT_ATTRIBUTES} th|td+",
    "th td": f"""
        {_ALIGNMENT_ATTRIBUTES} @abbr? @axis? @headers? @scope? @rowspan? @colspan? #text*
        {_INLINE_ELEMENTS}|paragraph|list*""",
}

_STATEMENT_ELEMENTS = (
    "act|encounter|observation|observationMedia|organizer|procedure|regionOfInterest"
    "|substanceAdministration|supply"
)
_PARTICIPATIONS = "subject? specimen* performer* author* informant* participant*"
_RELATIONSHIPS = "entryRelationship* reference* precondition*"
_ENTITY_ATTRIBUTES = "@classCode? @determinerCode?"
_MATERIAL_MEMBERS = "@classCode?=MMAT @determinerCode?=KIND code? name?"
_EVENT_ATTRIBUTES = "@classCode? @moodCode?=EVN"

# Leading members shared by every class, and the two elements that restrict a data type.
CLASS_BASE = f"{_ANY_MEMBERS} realmCode* typeId? templateId*"
RESTRICTED_TYPES = {
    DOCUMENT_ROOT: "ClinicalDocument",
    "typeId": r"@root=2\.16\.840\.1\.113883\.1\.3 @extension",
    "statusCode": f"""
        {_ANY_MEMBERS}
        @code?=normal|aborted|active|cancelled|completed|held|new|suspended|nullified|obsolete""",
}

CLASSES = {
    "ClinicalDocument": """
        @classCode?=DOCCLIN @moodCode?=EVN typeId id code title? effectiveTime:TS
        confidentialityCode languageCode? setId? versionNumber? copyTime? recordTarget+ author+
        dataEnterer? informant* custodian informationRecipient* legalAuthenticator? authenticator*
        participant*:Participant inFulfillmentOf* documentationOf* relatedDocument* authorization*
        componentOf? component:Body""",
    "recordTarget": "@typeCode?=RCT @contextControlCode? patientRole",
    "patientRole": "@classCode?=PAT id+ addr* telecom* patient? providerOrganization?",
    "patient": """
        @classCode?=PSN @determinerCode? id? name* administrativeGenderCode? birthTime?
        maritalStatusCode? religiousAffiliationCode? raceCode? ethnicGroupCode? guardian*
        birthplace? languageCommunication*""",
    "guardian": "@classCode?=GUARD id* code? addr* telecom* guardianPerson|guardianOrganization",
    "birthplace": "@classCode?=BIRTHPL place",
    "place": "@classCode?=PLC @determinerCode? name? addr?",
    "languageCommunication": "languageCode? modeCode? proficiencyLevelCode? preferenceInd?",
    "Person": "@classCode?=PSN @determinerCode? name*",
    "Organization": """
        @classCode?=ORG @determinerCode? id* name* telecom* addr* standardIndustryClassCode?
        asOrganizationPartOf?""",
    "asOrganizationPartOf": """
        @classCode?=PART id* code? statusCode?:CS effectiveTime? wholeOrganization?""",
    "author": "@typeCode?=AUT @contextControlCode? functionCode? time:TS assignedAuthor",
    "assignedAuthor": """
        @classCode?=ASSIGNED id+ code? addr* telecom* assignedPerson|assignedAuthoringDevice?
        representedOrganization?""",
    "assignedAuthoringDevice": """
        @classCode?=DEV @determinerCode? code? manufacturerModelName? softwareName?
        asMaintainedEntity*""",
    "asMaintainedEntity": "@classCode?=MNT effectiveTime? maintainingPerson",
    "assignedEntity": """
        @classCode?=ASSIGNED id+ code? addr* telecom* assignedPerson? representedOrganization?""",
    "dataEnterer": "@typeCode?=ENT @contextControlCode? time?:TS assignedEntity",
    "informant": "@typeCode?=INF @contextControlCode? assignedEntity|relatedEntity",
    "relatedEntity": "@classCode code? addr* telecom* effectiveTime? relatedPerson?",
    "custodian": "@typeCode?=CST assignedCustodian",
    "assignedCustodian": "@classCode?=ASSIGNED representedCustodianOrganization",
    "representedCustodianOrganization": "@classCode?=ORG @determinerCode? id+ name? telecom? addr?",
    "informationRecipient": "@typeCode?=PRCP|TRC intendedRecipient",
    "intendedRecipient": """
        @classCode?=ASSIGNED|HLTHCHRT id* addr* telecom* informationRecipient?:Person
        receivedOrganization?""",
    "legalAuthenticator": "@typeCode?=LA @contextControlCode? time:TS signatureCode assignedEntity",
    "authenticator": "@typeCode?=AUTHEN time:TS signatureCode assignedEntity",
    "Participant": "@typeCode @contextControlCode? functionCode? time? associatedEntity",
    "associatedEntity": """
        @classCode id* code? addr* telecom* associatedPerson? scopingOrganization?""",
    "inFulfillmentOf": "@typeCode?=FLFS order",
    "order": "@classCode? @moodCode?=RQO id+ code? priorityCode?",
    "documentationOf": "@typeCode?=DOC serviceEvent",
    "serviceEvent": f"{_EVENT_ATTRIBUTES} id* code? effectiveTime? performer*:Performer",
    "Performer": "@typeCode=PRF|PPRF|SPRF functionCode? time? assignedEntity",
    "relatedDocument": "@typeCode=APND|RPLC|XFRM parentDocument",
    "parentDocument": "@classCode?=DOCCLIN @moodCode?=EVN id+ code? text? setId? versionNumber?",
    "authorization": "@typeCode?=AUTH consent",
    "consent": "@classCode?=CONS @moodCode?=EVN id* code? statusCode",
    "componentOf": "@typeCode?=COMP encompassingEncounter",
    "encompassingEncounter": """
        @classCode?=ENC @moodCode?=EVN id* code? effectiveTime dischargeDispositionCode?
        responsibleParty? encounterParticipant* location?""",
    "responsibleParty": "@typeCode?=RESP assignedEntity",
    "encounterParticipant": "@typeCode=ADM|ATND|CON|DIS|REF time? assignedEntity",
    "location": "@typeCode?=LOC healthCareFacility",
    "healthCareFacility": "@classCode? id* code? location?:place serviceProviderOrganization?",
    "Body": "@typeCode?=COMP @contextConductionInd?=true nonXMLBody|structuredBody",
    "nonXMLBody": "@classCode?=DOCBODY @moodCode?=EVN text confidentialityCode? languageCode?",
    "structuredBody": """
        @classCode?=DOCBODY @moodCode?=EVN confidentialityCode? languageCode? component+""",
    "component": "@typeCode?=COMP @contextConductionInd?=true section",
    "section": """
        @ID? @classCode?=DOCSECT @moodCode?=EVN id? code? title? text?:Narrative
        confidentialityCode? languageCode? subject? author* informant* entry* component*""",
    "entry": f"@typeCode?=COMP|DRIV @contextConductionInd?=true {_STATEMENT_ELEMENTS}",
    "entryRelationship": f"""
        @typeCode=XCRPT|COMP|RSON|SPRT|CAUS|GEVL|MFST|REFR|SAS|SUBJ @inversionInd?
        @contextConductionInd? @negationInd? sequenceNumber? seperatableInd? {_STATEMENT_ELEMENTS}""",
    "act": f"""
        @classCode=ACT|ACCM|CONS|CTTEVENT|INC|INFRM|PCPR|REG|SPCTRT @moodCode @negationInd? id* code
        text? statusCode? effectiveTime? priorityCode? languageCode? {_PARTICIPATIONS} {_RELATIONSHIPS}""",
    "encounter": f"""
        @classCode=ENC @moodCode id* code? text? statusCode? effectiveTime? priorityCode? {_PARTICIPATIONS}
        {_RELATIONSHIPS}""",
    "observation": f"""
        @classCode=OBS|ALRT|CASE|CLNTRL|CNOD|COND|DGIMG|INVSTG|OBSCOR|OBSSER|OUTB|SPCOBS @moodCode
        @negationInd? id* code derivationExpr? text? statusCode? effectiveTime? priorityCode?
        repeatNumber? languageCode? value*:ANY interpretationCode* methodCode* targetSiteCode*
        {_PARTICIPATIONS} {_RELATIONSHIPS} referenceRange*""",
    "referenceRange": "@typeCode?=REFV observationRange",
    "observationRange criterion": r"""
        @classCode? @moodCode?=EVN\.CRT code? text? value?:ANY interpretationCode?""",
    "observationMedia": f"@ID? @classCode @moodCode id* languageCode? value:ED {_PARTICIPATIONS} {_RELATIONSHIPS}",
    "regionOfInterest": f"""
        @ID? @classCode=ROIOVL @moodCode=EVN id+ code:CS value+:INT {_PARTICIPATIONS} {_RELATIONSHIPS}""",
    "organizer": f"""
        @classCode=BATTERY|CLUSTER @moodCode id* code? statusCode effectiveTime? {_PARTICIPATIONS}
        reference* precondition* component*:Member""",
    "Member": f"""
        @typeCode?=COMP @contextConductionInd?=true sequenceNumber? seperatableInd? {_STATEMENT_ELEMENTS}""",
    "procedure": f"""
        @classCode=PROC @moodCode @negationInd? id* code? text? statusCode? effectiveTime?
        priorityCode? languageCode? methodCode* approachSiteCode* targetSiteCode* {_PARTICIPATIONS}
        {_RELATIONSHIPS}""",
    "substanceAdministration": f"""
        @classCode=SBADM @moodCode=EVN|INT|PRMS|PRP|RQO @negationInd? id* code? text? statusCode?
        effectiveTime* priorityCode? repeatNumber? routeCode? approachSiteCode* doseQuantity?
        rateQuantity? maxDoseQuantity?:RTO administrationUnitCode? subject? specimen* consumable
        {_PARTICIPATIONS} {_RELATIONSHIPS}""",
    "supply": f"""
        @classCode=SPLY @moodCode=EVN|INT|PRMS|PRP|RQO id* code? text? statusCode? effectiveTime*
        priorityCode* repeatNumber? independentInd?:BL quantity?:PQ expectedUseTime?:IVL_TS subject?
        specimen* product? {_PARTICIPATIONS} {_RELATIONSHIPS}""",
    "consumable": "@typeCode?=CSM manufacturedProduct",
    "product": "@typeCode?=PRD manufacturedProduct",
    "manufacturedProduct": """
        @classCode?=MANU id* manufacturedLabeledDrug|manufacturedMaterial
        manufacturerOrganization?""",
    "manufacturedLabeledDrug": _MATERIAL_MEMBERS,
    "manufacturedMaterial": f"{_MATERIAL_MEMBERS} lotNumberText?",
    "subject": "@typeCode?=SBJ @contextControlCode? awarenessCode? relatedSubject",
    "relatedSubject": "@classCode?=PAT|PRS code? addr* telecom* subject?:SubjectPerson",
    "SubjectPerson": "@classCode?=PSN @determinerCode? name* administrativeGenderCode? birthTime?",
    "specimen": "@typeCode?=SPC specimenRole",
    "specimenRole": "@classCode?=SPEC id* specimenPlayingEntity?:playingEntity",
    "performer": "@typeCode?=PRF time? modeCode? assignedEntity",
    "participant": "@typeCode @contextControlCode? time? awarenessCode? participantRole",
    "participantRole": """
        @classCode? id* code? addr* telecom* playingDevice|playingEntity? scopingEntity?""",
    "playingDevice": f"{_ENTITY_ATTRIBUTES} code? manufacturerModelName? softwareName?",
    "playingEntity": f"{_ENTITY_ATTRIBUTES} code? quantity*:PQ name* desc?",
    "scopingEntity": f"{_ENTITY_ATTRIBUTES} id* code? desc?",
    "precondition": "@typeCode?=PRCN criterion",
    "reference": """
        @typeCode=XCRPT|RPLC|SPRT|ELNK|REFR|SUBJ seperatableInd?
        externalAct|externalObservation|externalProcedure|externalDocument""",
    "externalAct externalObservation externalProcedure": f"{_EVENT_ATTRIBUTES} id* code? text?",
    "externalDocument": f"{_EVENT_ATTRIBUTES} id* code? text? setId? versionNumber?",
}

_CCDA_OID = "2.16.840.1.113883.10.20.22"
_RESULT_CONSTRAINTS = (
    "@classCode=OBS @moodCode=EVN id code statusCode effectiveTime value"
)
_PATIENT_ROLE_PATH = "recordTarget/patientRole"
# The LOINC codes of the medication, result, vital sign, allergy and procedure sections.
_SECTION_CODES = {1: "10160-0", 3: "30954-2", 4: "8716-3", 6: "48765-2", 7: "47519-4"}

# Maps each Consolidated CDA templateId to the element it applies to, followed by the required
# paths relative to that element. A nullFlavor along a path waives the rest of that path.
TEMPLATES = {
    f"{_CCDA_OID}.1.1": f"""
        ClinicalDocument realmCode/@code=US typeId/@extension=POCD_HD000040 title languageCode
        {_PATIENT_ROLE_PATH}/addr/streetAddressLine {_PATIENT_ROLE_PATH}/addr/city {_PATIENT_ROLE_PATH}/telecom {_PATIENT_ROLE_PATH}/patient/name/given
        {_PATIENT_ROLE_PATH}/patient/name/family {_PATIENT_ROLE_PATH}/patient/administrativeGenderCode/@code=F|M|UN
        {_PATIENT_ROLE_PATH}/patient/birthTime author/assignedAuthor/addr author/assignedAuthor/telecom""",
    **{
        f"{_CCDA_OID}.2.{number}{variant}": f"section code/@code={code} title text {entries}"
        for number, code in _SECTION_CODES.items()
        for variant, entries in {"": "", ".1": "entry"}.items()
    },
    f"{_CCDA_OID}.4.1": "organizer @moodCode=EVN id code component/observation",
    f"{_CCDA_OID}.4.2": f"observation {_RESULT_CONSTRAINTS}",
    f"{_CCDA_OID}.4.7": f"""
        observation {_RESULT_CONSTRAINTS} code/@code=ASSERTION statusCode/@code=completed
        participant/@typeCode=CSM participant/participantRole/playingEntity/code""",
    f"{_CCDA_OID}.4.14": "procedure @classCode=PROC id code statusCode",
    f"{_CCDA_OID}.4.16": """
        substanceAdministration @moodCode=EVN|INT id statusCode effectiveTime doseQuantity""",
    f"{_CCDA_OID}.4.23": "manufacturedProduct @classCode=MANU manufacturedMaterial/code",
    f"{_CCDA_OID}.4.26": """
        organizer @classCode=CLUSTER @moodCode=EVN id code statusCode/@code=completed effectiveTime
        component/observation""",
    f"{_CCDA_OID}.4.27": f"observation {_RESULT_CONSTRAINTS} statusCode/@code=completed value/@unit",
    f"{_CCDA_OID}.4.30": """
        act @classCode=ACT @moodCode=EVN id statusCode effectiveTime
        entryRelationship/observation""",
}
